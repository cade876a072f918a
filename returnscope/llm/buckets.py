"""Join rows to the members of their bucket, using salting to handle skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnscope.llm.corpus import store
from returnscope.operators.skew import join_lookup


def join_bucket_members(
    probes_df: DataFrame, members_df: DataFrame, tile_size: int = 128
) -> DataFrame:
    """Join each row of ``probes_df`` to the ``members`` of its ``bucket``, one row per tile.

    ``members_df`` has the columns ``bucket`` and ``member``. Oversized buckets are salted into
    tiles of about ``tile_size`` members to spread them across tasks.
    """
    tiles_expr = F.ceil(F.count("*") / tile_size).alias("tiles")
    skewed_df = store(members_df.groupBy("bucket").agg(tiles_expr).where("tiles > 1"))
    tile_count = F.coalesce("tiles", F.lit(1))
    tiles_df = (
        join_lookup(members_df, skewed_df, "bucket")
        .groupBy("bucket", F.pmod(F.xxhash64("member"), tile_count).alias("tile"))
        .agg(F.collect_list("member").alias("members"))
    )
    salt = F.explode(F.sequence(F.lit(0), tile_count - 1))
    salted_df = (
        join_lookup(probes_df, skewed_df, "bucket")
        .withColumn("tile", salt)
        .drop("tiles")
    )
    return salted_df.join(tiles_df, ["bucket", "tile"]).drop("tile")
