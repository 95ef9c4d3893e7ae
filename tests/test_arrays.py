from itertools import accumulate

from pyspark.sql.functions import col

from readmeter.functions.arrays import running_totals
from tests.compare import collect_rows


def test_running_totals_match_accumulate_for_short_arrays(spark):
    arrays_df = spark.range(35).selectExpr(
        "slice(sequence(3, 40), 1, int(id)) AS numbers"
    )
    for numbers, totals in collect_rows(
        arrays_df.withColumn("totals", running_totals(col("numbers")))
    ):
        assert totals == list(accumulate(numbers))
