"""Load the star into a relational warehouse over JDBC.

Spark's JDBC writer commits per partition, so a load is not atomic: dimensions are written first
and the fact last, which keeps every committed fact's keys present in the dimensions. The
connection settings are arguments; credentials travel in ``properties``, never in the URL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from voyagemart.operators.star import Star


def jdbc_properties(user: str, password: str, driver: str | None = None, **extra: str) -> dict[str, str]:
    """Connection properties for ``DataFrameWriter.jdbc``."""
    props = {"user": user, "password": password, **extra}
    if driver:
        props["driver"] = driver
    return props


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    mode: str = "append",
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Write one table; ``num_partitions`` caps the number of concurrent connections."""
    if num_partitions:
        df = df.coalesce(num_partitions)
    (
        df.write.mode(mode)
        .option("batchsize", str(batch_size))
        .jdbc(url, table, mode=mode, properties=dict(properties))
    )


def write_star(
    star: Star,
    url: str,
    properties: Mapping[str, str],
    mode: str = "append",
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> None:
    """Write the three dimensions, then the fact. ``mode='overwrite'`` replaces each table."""
    for table, df in star.tables().items():
        write_table(df, url, table, properties, mode, batch_size, num_partitions)
