"""Deployment settings, usually loaded from a TOML file."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Sequence
from dataclasses import dataclass, field, fields

MAX_LOSS_PCT = 0.1
MAX_INSERT_BATCH = 200_000
PASSWORD_ENV_VAR = "LOGKILN_JDBC_PASSWORD"
ACCESS_LOG_TAG = "tag:access_logs"


@dataclass(frozen=True)
class JdbcSettings:
    """Settings for the external database that mirrors the loaded rows, the marts, or both."""

    url: str
    table: str = "stg_access_log"
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    batch_rows: int = 10_000
    connections: int = 8
    mirror_requests: bool = True
    mirror_marts: bool = True

    def __post_init__(self) -> None:
        if not 1 <= self.batch_rows <= MAX_INSERT_BATCH:
            raise ValueError(f"batch_rows must lie between 1 and {MAX_INSERT_BATCH}")
        if self.connections < 1:
            raise ValueError("connections must be at least 1")


@dataclass(frozen=True)
class Model:
    """A user-defined table or view: a ``select`` over the models and tables named in ``inputs``."""

    name: str
    select: str
    inputs: Sequence[str]
    kind: str = "table"
    tags: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.kind not in ("table", "view"):
            raise ValueError(
                f"The kind of the model '{self.name}' must be 'table' or 'view'"
            )


@dataclass(frozen=True)
class Settings:
    """Storage locations and run options. Directories may be any Hadoop file system URI."""

    log_dir: str | None = None
    database: str = "logkiln"
    warehouse_dir: str | None = None
    requests_table: str = "stg_access_log"
    staging_dir: str | None = None
    archive_root: str | None = None
    skip_archive: bool = False
    keep_staged: bool = False
    max_loss_pct: float = MAX_LOSS_PCT
    models: tuple[str, ...] = ()
    own_models: tuple[Model, ...] = ()
    incremental_marts: bool = False
    jdbc: JdbcSettings | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.max_loss_pct <= 100:
            raise ValueError("max_loss_pct must lie between 0 and 100")

    @property
    def mirrors_requests(self) -> bool:
        return self.jdbc is not None and self.jdbc.mirror_requests

    @property
    def mirrors_marts(self) -> bool:
        return self.jdbc is not None and self.jdbc.mirror_marts

    def require(self, name: str):
        """Return a setting that only some jobs need, raising ``ValueError`` if it is unset."""
        value = getattr(self, name)
        if value is None:
            raise ValueError(f"This job needs the setting '{name}'")
        return value

    @classmethod
    def from_file(cls, path: str, /, **overrides) -> Settings:
        """Load settings from a TOML file.

        The JDBC password is read from the environment so that it need not be stored in the file.
        """
        with open(path, "rb") as file:
            config = tomllib.load(file) | overrides
        models = config.get("models", ())
        config["models"] = tuple(models.split() if isinstance(models, str) else models)
        config["own_models"] = tuple(
            _validate_settings(Model, model) for model in config.get("own_models", ())
        )
        if "jdbc" in config:
            credentials = {"password": os.environ.get(PASSWORD_ENV_VAR)}
            config["jdbc"] = _validate_settings(
                JdbcSettings, credentials | config["jdbc"]
            )
        return _validate_settings(cls, config)


def _validate_settings(settings_cls: type, config: dict):
    """Build ``settings_cls`` from ``config``, rejecting unknown keys and non-boolean flags.

    A flag set to the string ``"false"`` would otherwise be truthy.
    """
    defaults = {setting.name: setting.default for setting in fields(settings_cls)}
    for name, value in config.items():
        if name not in defaults:
            raise ValueError(
                f"Unknown setting '{name}'; choose from {', '.join(defaults)}"
            )
        if isinstance(defaults[name], bool) and not isinstance(value, bool):
            raise ValueError(f"The setting '{name}' must be true or false")
    return settings_cls(**config)


def parse_assignment(text: str) -> tuple[str, object]:
    """Split ``name=value``, parsing the value as TOML and falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, tomllib.loads(f"value = {value}")["value"]
    except tomllib.TOMLDecodeError:
        return name, value
