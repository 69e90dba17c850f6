import pytest


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Use three shuffle partitions to cover multi-partition execution with little task overhead."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
