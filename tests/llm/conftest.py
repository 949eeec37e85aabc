import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.llm.support import SCHEMAS
from tests.support.tables import as_arrow


@pytest.fixture(scope="session")
def make_corpus(spark, tmp_path_factory):
    """Return a factory that writes a corpus folder from lists of rows; omitted tables are empty."""

    def write_corpus(**tables: list[tuple]) -> str:
        folder = tmp_path_factory.mktemp("corpus")
        for name, ddl in SCHEMAS.items():
            arrow_table = as_arrow(tables.get(name, []), StructType.fromDDL(ddl))
            pq.write_table(arrow_table, folder / f"{name}.parquet")
        return str(folder)

    return write_corpus
