"""Join helpers: size-checked broadcasts and a shuffle join that splits hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest table that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 500_000
BROADCAST_BYTE_LIMIT = 256 << 20


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when `df` has at most `max_rows` rows (counts no further) and isn't too large for memory."""
    wide = [F.octet_length(F.col(f.name)) for f in df.schema if isinstance(f.dataType, T.StringType | T.BinaryType)]
    size = sum((F.coalesce(c, F.lit(0)) for c in wide), F.lit(8 * len(df.columns)))
    rows, total = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(size)).first()
    return rows <= max_rows and (total or 0) <= BROADCAST_BYTE_LIMIT


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark `df` for broadcast when its size is proven small, else leave it to a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def split_hot_keys(counts: DataFrame, total: int, partitions: int) -> DataFrame:
    """From (key, rows), the keys that fill half a partition or more, as (key, parts).

    A key gets two parts for each partition that its rows would fill. As the shares of all
    keys add up to one, that makes at most 2 * `partitions` keys and 4 * `partitions` parts.
    """
    key, rows = counts.columns
    half = max(1.0, total / partitions / 2)
    return counts.where(F.col(rows) >= half).select(key, F.ceil(F.col(rows) / half).cast("int").alias("parts"))


def hot_keys(df: DataFrame, key: str, sample_rows: int = 2_000_000, tasks: int = 0) -> DataFrame:
    """The keys of `df` worth splitting, as a small local table (key, parts).

    Estimated from a sample of about `sample_rows` rows, enough to find such keys whatever
    the table's size. It only steers the physical plan; results never depend on it.
    `tasks` is the same as in `salted_join`.
    """
    total = df.count()
    fraction = min(1.0, sample_rows / max(1, total))
    counts = df.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=17).groupBy(key).agg(F.count(F.lit(1)))
    found = split_hot_keys(counts, int(total * fraction), max(tasks, shuffle_partitions(df)))
    return df.sparkSession.createDataFrame(found.collect(), found.schema)


def salted_join(
    big: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    hot: DataFrame | None = None,
    spread: list[str] | None = None,
    null_safe: bool = False,
    tasks: int = 0,
) -> DataFrame:
    """Equi-join a large, possibly skewed table to one unique on `key`.

    `hot` has the number of parts of each key worth splitting (default: found by
    `hot_keys`). Rows of `big` with such a key are dealt over its parts by a hash of the
    `spread` columns, and the other table's row is copied once for each part. Other keys
    join as an ordinary shuffle join. NULL keys match nothing and are dealt over all
    partitions; with `null_safe` they match NULL and may be hot like any other. `how` is
    "inner", "left", "left_anti" or "left_semi", with `big` on the left. `tasks` is the least
    number of tasks that share the join, for tables too large for the session's shuffle partitions.
    """
    partitions = max(tasks, shuffle_partitions(big))
    hot = F.broadcast(hot_keys(big, key, tasks=tasks) if hot is None else hot)

    def join(left: DataFrame, right: DataFrame, columns: list[str], how: str) -> DataFrame:
        return null_safe_join(left, right, columns, how) if null_safe else left.join(right, columns, how)

    alone = F.lit(1) if null_safe else F.when(F.col(key).isNull(), partitions).otherwise(1)
    dealt = F.pmod(F.xxhash64(*(spread or big.columns)), F.coalesce("parts", alone))
    left = join(big, hot, [key], "left").withColumn("_part", dealt.cast("int")).drop("parts")
    copies = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    right = join(dim, hot, [key], "left").withColumn("_part", copies).drop("parts")
    if partitions > shuffle_partitions(big):
        right = right.repartition(partitions, key, "_part")  # the left side follows
    return join(left, right, [key, "_part"], how).drop("_part")


def null_safe_join(left: DataFrame, right: DataFrame, columns: list[str], how: str = "inner") -> DataFrame:
    """Join on `columns` with NULL equal to NULL; the right side's copies are dropped."""
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") for c in columns], *[c for c in right.columns if c not in columns]
    )
    cond = None
    for c in columns:
        term = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in columns])
