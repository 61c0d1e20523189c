"""Table lookup and rebuild logic shared by the silver, gold and clean layers."""

import json
import warnings
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from bankmart.settings import DEFAULTS, Settings
from bankmart.sources.feeds import BASE_FEEDS, Feed
from bankmart.sources.storage import get_fingerprint
from bankmart.sources.warehouse import Layer

# Settings that control the cleaning rules.
_RULE_SETTINGS = ("customer_id_pattern", "junk", "products", "campaign_patches")


class LayerTables(ABC):
    """Access a layer's tables by name, reading them if current and otherwise computing on demand.

    A stored table is current if its input feeds and rules are unchanged since it was built. This
    keeps the returned tables consistent with each other, even after an interrupted build.

    Attributes:
        layer_name: The layer's folder in the warehouse.
        build_order: Groups of tables, each depending only on earlier groups.
        feeds_of: The raw feeds each table depends on.
        dated: The tables that also depend on the reporting date.
    """

    layer_name: ClassVar[str]
    build_order: ClassVar[Sequence[Sequence[str]]]
    feeds_of: ClassVar[Mapping[str, Sequence[Feed]]]
    dated: ClassVar[Collection[str]] = ()

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ):
        self.settings = settings
        self._spark = spark
        self._data_dir = data_dir
        self._layer = Layer(spark, settings.warehouse, self.layer_name)
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            self._tables[table] = self._stored_or(table, lambda: self._derive(table))
        return self._tables[table]

    def is_current(self, table: str) -> bool:
        """Return whether the table is stored with a manifest matching current inputs and settings."""
        return self._layer.has(table) and self._layer.manifest(
            table
        ) == self._manifest_of(table)

    def manifest(self, feeds: Iterable[Feed], is_dated: bool) -> dict | None:
        """Return the settings and feed fingerprints a table depends on; None without a warehouse."""
        if not self.settings.warehouse:
            return None
        setting_names = (*_RULE_SETTINGS, "today") if is_dated else _RULE_SETTINGS
        manifest = {name: getattr(self.settings, name) for name in setting_names}
        manifest["inputs"] = [self._fingerprints[feed.name] for feed in feeds]
        return json.loads(json.dumps(manifest, default=str))

    def rebuild(self, table: str) -> DataFrame:
        """Rebuild and overwrite a single table."""
        self._replace([table])
        return self._tables[table]

    def rebuild_all(self) -> dict[str, DataFrame]:
        """Rebuild all tables in dependency order, writing each group before building the next."""
        for group in self.build_order:
            self._replace(group)
        return dict(self._tables)

    def ensure_stored(self) -> None:
        """Build any missing or stale tables."""
        for group in self.build_order:
            self._replace([table for table in group if not self.is_current(table)])

    @cached_property
    def _fingerprints(self) -> dict[str, tuple | None]:
        return {
            feed.name: get_fingerprint(self._spark, feed.path(self._data_dir))
            for feed in BASE_FEEDS
        }

    def _manifest_of(self, table: str) -> dict | None:
        return self.manifest(self.feeds_of[table], table in self.dated)

    def _replace(self, tables: Sequence[str]) -> None:
        self._tables |= self._layer.replace_all(tables, self._derive, self._manifest_of)

    def _stored_or(self, table: str, fallback: Callable[[], DataFrame]) -> DataFrame:
        """Return the stored table if current, else ``fallback()``, which may be a partial table."""
        if self.is_current(table):
            return (
                self._tables[table]
                if table in self._tables
                else self._layer.read(table)
            )
        if self._layer.has(table):
            warnings.warn(
                f"{self.layer_name}.{table} is stale and is derived anew", stacklevel=2
            )
        return fallback()

    def _raw(self, feed: Feed) -> DataFrame:
        return feed.read(self._spark, self._data_dir)

    @abstractmethod
    def _derive(self, table: str) -> DataFrame:
        """Compute a table from the upstream layer."""
