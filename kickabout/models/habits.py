"""Player segmentation by time of day and weekend activity."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, count_if, lit

from kickabout.functions.clock import DAY_PARTS, day_part, is_weekend
from kickabout.models.features import as_vector
from kickabout.operators.aggregates import frequency
from kickabout.operators.bookings import with_match
from kickabout.sources.scratch import materialize, materialize_and_count
from kickabout.sources.warehouse import Warehouse

SHARES = [f"{part}_share" for part in (*DAY_PARTS, "weekend")]

_PATTERNS_PER_TASK = 500_000


def player_habit_segments(
    spark: SparkSession, source: str, target: str | None = None, *, segments: int = 5
) -> DataFrame:
    """Cluster players with k-means by their share of bookings in each day part and on weekends.

    Also writes each segment's mean shares and player count to ``habit_centres``.
    """
    inputs = Warehouse(spark, source)
    db = inputs.branch(target)
    bookings = with_match(inputs.read("matches_players"), inputs.read("match_offer"))
    conditions = [
        *(day_part("start_time") == part for part in DAY_PARTS),
        is_weekend("start_time"),
    ]
    shares = [
        (count_if(condition) / count("*")).alias(name)
        for name, condition in zip(SHARES, conditions)
    ]
    player_segments = db.write(
        _cluster_players(
            materialize(bookings.groupBy("player_id").agg(*shares)), segments
        )
    )
    centroids = (
        db.read(player_segments)
        .groupBy("segment")
        .agg(*(avg(name).alias(name) for name in SHARES), count("*").alias("players"))
    )
    db.commit(replace={"habit_segments": player_segments, "habit_centres": centroids})
    return db.read("habit_segments")


def _cluster_players(players: DataFrame, num_segments: int) -> DataFrame:
    """Add ``segment`` by fitting k-means to the distinct share vectors, weighted by player count.

    K-means initialization samples per partition, so the vectors are partitioned and sorted
    deterministically. This makes the segments reproducible on any Spark cluster.
    """
    patterns, num_patterns = materialize_and_count(
        frequency(players, *SHARES, name="players")
    )
    if num_patterns < 2:
        return players.withColumn("segment", lit(0))
    partitioned = patterns.repartition(num_patterns // _PATTERNS_PER_TASK + 1, *SHARES)
    training = partitioned.sortWithinPartitions(*SHARES).select(
        as_vector(*SHARES), "players"
    )
    # Spark's k-means fails if initialization finds fewer than k points, so run one step per segment.
    model = KMeans(
        k=min(num_segments, num_patterns),
        initSteps=num_segments,
        maxIter=50,
        tol=1e-3,
        seed=1,
        weightCol="players",
        predictionCol="segment",
    ).fit(training)
    return model.transform(players.select("*", as_vector(*SHARES))).drop("features")
