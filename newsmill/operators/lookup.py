"""Element-wise key-value lookups on array columns, with one output row per input row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_list,
    crc32,
    from_json,
    lit,
    posexplode,
    size,
    struct,
    to_json,
    transform,
    when,
)

from newsmill.functions.text import digest
from newsmill.operators.groups import join_per_key

MAX_INLINE_BYTES = 2 * 1024 * 1024


class KeyValueLookup:
    """A lookup table mapping unique string keys (first column) to values (second column).

    Exploding texts, joining on tokens and regrouping shuffles the whole corpus. To avoid this, a
    table that fits in ``max_inline_bytes`` is inlined in the query plan as a literal. A larger
    table is joined, once per distinct key array. Both strategies return the same rows.

    ``fingerprint`` is a short hash that changes whenever the entries change.
    """

    def __init__(
        self, entries: DataFrame, max_inline_bytes: int = MAX_INLINE_BYTES
    ) -> None:
        self._entries = entries.toDF("key", "value").filter("key IS NOT NULL")
        encoded_df = self._entries.selectExpr(
            "crc32(key) AS hash", "to_json(map(key, value)) AS json"
        )
        size_bytes, self.fingerprint = encoded_df.selectExpr(
            "coalesce(sum(octet_length(json)), 0)",
            "hex(coalesce(bit_xor(xxhash64(json)), 0))",
        ).first()
        self.is_inline = size_bytes <= max_inline_bytes
        if self.is_inline:
            self._inline(encoded_df.collect())

    def values_of(
        self,
        df: DataFrame,
        keys: Column,
        output_col: str,
        extract: Callable[[Column], Column] = lambda value: value,
    ) -> DataFrame:
        """Add the array ``output_col`` with the value for each of ``keys``, or null if missing.

        ``extract`` selects the required part of each value, which avoids copying the rest.
        """
        if self.is_inline:
            return df.withColumn(
                output_col, transform(keys, lambda key: extract(self._value_of(key)))
            )
        return self._join(df, keys, output_col).withColumn(
            output_col, transform(output_col, extract)
        )

    def _inline(self, encoded_entries: list[Row]) -> None:
        # Spark map lookups are linear scans, so bucket the keys into many small maps by the
        # low-order bits of their hash.
        self._mask = (1 << len(encoded_entries).bit_length()) - 1
        buckets: list[list[str]] = [[] for _ in range(self._mask + 1)]
        for entry in encoded_entries:
            buckets[entry.hash & self._mask].append(entry.json[1:-1])
        maps_json = ",".join("{" + ",".join(bucket) + "}" for bucket in buckets)
        value_type = self._entries.schema["value"].dataType.simpleString()
        self._buckets = from_json(
            lit(f"[{maps_json}]"), f"array<map<string, {value_type}>>"
        )

    def _value_of(self, key: Column) -> Column:
        return self._buckets[crc32(key).bitwiseAND(self._mask).cast("int")][key]

    def _join(self, df: DataFrame, keys: Column, output_col: str) -> DataFrame:
        keyed_df = df.withColumn("_keys", keys).withColumn(
            "_text", digest(to_json("_keys"))
        )
        sorted_entries = array_sort(
            collect_list(struct("position", "value")),
            lambda a, b: a.position - b.position,
        )
        values_df = (
            keyed_df.select("_text", "_keys")
            .distinct()
            .select("_text", posexplode("_keys").alias("position", "key"))
            .join(self._entries, "key", "left")
            .groupBy("_text")
            .agg(sorted_entries["value"].alias("_values"))
        )
        values = when(size("_keys") == 0, array()).otherwise(col("_values"))
        joined_df = join_per_key(keyed_df, values_df, ["_text"], "left")
        return joined_df.withColumn(output_col, values).drop(
            "_keys", "_text", "_values"
        )
