"""A versioned table of immutable directories, with a small manifest that lists the current ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.sources.storage import Location, NewFolder
from rollbook.sources.tables import conform_to_schema

_MAX_RETIRED_VERSIONS = 9


class VersionedTable:
    """A table where each version is an ordered list of layers, committed by an atomic manifest update.

    The manifest also records the included loads, so running totals never count a load twice.
    Superseded layers are retained only for in-flight readers. Each run deletes its own superseded layers,
    except the most recent few, and leaves those of other runs untouched; `retired` lists them for cleanup.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._marker = Location(spark, f"{path}/_current")
        self._written: list[NewFolder] = []

    def read(self) -> DataFrame:
        """Read all current layers. Returns an empty DataFrame if nothing has been published."""
        return self._read(self._current()["layers"])

    def layers(self) -> list[DataFrame]:
        """Return the current layers, oldest first."""
        return [self._read([layer]) for layer in self._current()["layers"]]

    def layer_bytes(self) -> list[int]:
        """Return the size in bytes of each current layer."""
        return [layer["bytes"] for layer in self._current()["layers"]]

    def loads(self) -> list[str]:
        """Return the load names recorded with the current version."""
        return self._current()["loads"]

    def publish(
        self, df: DataFrame, load_names: Sequence[str] = (), keep_layers: int = 0
    ) -> None:
        """Publish `df` as a new layer, keeping the oldest `keep_layers` layers and replacing the rest."""
        layer_dir = NewFolder(self.spark, self.path, "layer")
        conform_to_schema(df, self.schema).write.parquet(layer_dir.path)
        layers = [
            *self._current()["layers"][:keep_layers],
            {"folder": layer_dir.name, "bytes": sum(layer_dir.file_sizes())},
        ]
        self._marker.write_json({"layers": layers, "loads": list(load_names)})
        self._written.append(layer_dir)
        stale_dirs = [
            d
            for d in self._written
            if all(d.name != layer["folder"] for layer in layers)
        ]
        for stale_dir in stale_dirs[:-_MAX_RETIRED_VERSIONS]:
            self._written.remove(stale_dir)
            stale_dir.remove()

    def retired(self) -> list[str]:
        """List layer directories not referenced by the current version, including any still being written."""
        current_names = {layer["folder"] for layer in self._current()["layers"]}
        names = Location(self.spark, self.path).names() if current_names else []
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("layer-") and name not in current_names
        ]

    def _read(self, layers: Sequence[dict]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{layer['folder']}" for layer in layers)
        )

    def _current(self) -> dict:
        return self._marker.read_json() or {"layers": [], "loads": []}
