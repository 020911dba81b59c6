import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Builds a DataFrame from rows and a schema, over several partitions."""
    return lambda rows, schema: spark.createDataFrame(rows, schema).repartition(3)
