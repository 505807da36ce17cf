import pytest
from logkiln.settings import ACCESS_LOG_TAG, Model, Settings
from tests.support import march_ts

TAGS = (ACCESS_LOG_TAG,)
TOTAL_MODEL = Model("total", "SELECT sum(requests) AS n FROM busy", ["busy"], tags=TAGS)
BUSY_MODEL = Model(
    "busy", "SELECT * FROM fct_requests_hourly", ["fct_requests_hourly"], "view", TAGS
)
UNTAGGED_MODEL = Model("untagged", "SELECT * FROM stg_requests", ["stg_requests"])


def test_models_are_read_from_the_settings_file(tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        '[[own_models]]\nname = "one"\nselect = "SELECT 1"\ninputs = []\nkind = "view"'
    )
    assert Settings.from_file(settings_path).own_models == (
        Model("one", "SELECT 1", [], "view"),
    )
