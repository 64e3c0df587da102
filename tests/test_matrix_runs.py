import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr
from tests.support import write_table
from vitalgrid.operators import binning, matrices
from vitalgrid.operators.matrices import MatrixColumn
from vitalgrid.sources.small_tables import create_small_table

COLUMNS = [
    MatrixColumn("A", -1.5, 2.0, 0.3),
    MatrixColumn("FLAT", 1.0, 1.0, -0.0),
    MatrixColumn("RARE", 0.0, 1.0, 0.7),
]
RUNS_TYPE = pa.list_(pa.struct({"value": pa.float32(), "hours": pa.int32()}))


def build_series(spark, cells):
    return binning.build_admission_series(
        create_small_table(spark, cells, binning.CELL_DDL)
    ).drop("readings")


@pytest.mark.parametrize(
    ("value", "static"),
    [(np.nan, "array(1)"), (None, "array(1)"), (1.0, "array(NULL)"), (1.0, "NULL")],
)
def test_run_length_encoding_raises_with_admission_id_on_null_or_nan(
    spark, value, static
):
    series_df = build_series(spark, [(7, "A", 5, value, 1)]).withColumn(
        "static", expr(static).cast("array<float>")
    )
    with pytest.raises(Exception, match="admission 7"):
        matrices.build_matrices(series_df, COLUMNS, as_runs=True).collect()
