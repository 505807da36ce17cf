"""Report entry points. Each one runs against a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from logkiln.operators import sessions
from logkiln.reports import clients, errors, estimates, navigation, traffic
from logkiln.sources import snapshot


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, unique IPs and bytes by day, status class and method, with subtotals."""
    return traffic.rollup(snapshot.requests(spark, data_dir))


def top_paths_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested paths per day."""
    return traffic.top_paths(snapshot.requests(spark, data_dir))


def user_agent_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic by user agent product."""
    return traffic.agent_shares(snapshot.requests(spark, data_dir))


def route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, errors and response sizes by route (path with numeric IDs normalized)."""
    return traffic.routes(snapshot.requests(spark, data_dir))


def traffic_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over an hour between requests, which indicate outages or missing data."""
    return traffic.gaps(snapshot.requests(spark, data_dir))


def errors_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily error mart ranked by descending error count."""
    return errors.ranked(snapshot.requests(spark, data_dir))


def error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours whose server error rate is over three times that of the preceding 24 hours."""
    return errors.spikes(snapshot.requests(spark, data_dir))


def outage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages: consecutive hours with a server error rate of at least 20%."""
    return errors.outages(snapshot.requests(spark, data_dir))


def new_error_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find errors that did not occur in the preceding week."""
    return errors.new_errors(snapshot.requests(spark, data_dir))


def error_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each server error to the client's next successful retry within ten minutes."""
    return errors.recoveries(snapshot.requests(spark, data_dir))


def broken_link_referers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referers that link to missing paths."""
    return errors.broken_links(snapshot.lines(spark, data_dir))


def top_clients_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten IPs per day by bytes served."""
    return clients.top_clients(snapshot.requests(spark, data_dir))


def rolling_unique_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct IPs over rolling 1-, 7- and 28-day windows, along with first-seen IPs."""
    return clients.rolling_addresses(snapshot.requests(spark, data_dir))


def client_retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new IPs."""
    return clients.weekly_retention(snapshot.requests(spark, data_dir))


def client_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each IP's peak 60-second window, for setting rate limits and detecting floods."""
    return clients.peak_rates(snapshot.requests(spark, data_dir))


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests by IP, with the entry and exit path of each session."""
    return sessions.sessions(snapshot.requests(spark, data_dir))


def path_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the site's navigation graph of page-to-page transition counts."""
    return navigation.transitions(snapshot.requests(spark, data_dir))


def path_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank from observed visitor transitions."""
    return navigation.page_ranks(snapshot.requests(spark, data_dir))


def click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click depth from the home page, to find deep or unreachable pages."""
    return navigation.click_depths(snapshot.requests(spark, data_dir))


def scanner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IPs that probe the same rare, non-existent paths."""
    return navigation.scanner_groups(snapshot.requests(spark, data_dir))


def approx_unique_ips(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Store hourly IP sketches and use them to estimate hourly, daily and total unique IPs."""
    sketches = estimates.build_hourly_ip_sketches(snapshot.requests(spark, data_dir))
    return estimates.address_estimates(
        snapshot.publish(sketches, "address_sketches", database)
    )


def approx_bytes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail response sizes per day and status class."""
    return estimates.size_quantiles(snapshot.requests(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the paths and IPs that account for at least 0.5% of all requests."""
    return estimates.heavy_hitters(snapshot.requests(spark, data_dir))


def sample_by_status_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of 100 requests per day and status class."""
    return estimates.stratified_sample(snapshot.requests(spark, data_dir))
