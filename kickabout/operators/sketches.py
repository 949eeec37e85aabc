"""Heavy-hitter detection in bounded memory."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode

from kickabout.operators.aggregates import frequency


def find_heavy_hitters(df: DataFrame, key: str, min_support: float) -> DataFrame:
    """Return (key, rows, all_rows) for values in at least ``min_support`` of the non-null rows.

    The first pass builds a frequent-items sketch with 2 / ``min_support`` counters, which has no
    false negatives. The second pass counts the candidates exactly and puts all other values in one
    group. The sketch size therefore bounds the broadcast, the shuffle and the window, regardless
    of key cardinality.
    """
    values = df.select(key).filter(col(key).isNotNull())
    sketch = values.freqItems([key], min_support / 2)
    candidates = sketch.select(explode(sketch[0]).alias("candidate"))
    tagged = values.join(broadcast(candidates), col(key) == col("candidate"), "left")
    threshold = Fraction(str(min_support))
    return (
        frequency(tagged, col("candidate").alias(key), name="rows")
        .withColumn("all_rows", F.sum("rows").over(Window.partitionBy()))
        .filter(col(key).isNotNull())
        .filter(
            col("rows") * threshold.denominator >= col("all_rows") * threshold.numerator
        )
    )
