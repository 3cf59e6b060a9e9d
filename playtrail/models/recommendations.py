"""Artist recommendations using co-occurrence candidate generation and ALS scoring.

Scoring every artist for every user would require a cross join. Instead, each artist has a short
list of neighbours (the most common favourites of its listeners), and a user's candidates are the
neighbours of artists they have played. Scoring those keeps the work proportional to the input.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log1p

from playtrail.functions.times import start_of_day
from playtrail.operators.copies import repeat_rows
from playtrail.operators.joins import broadcast_or_salted_join
from playtrail.operators.partitions import get_task_parallelism
from playtrail.operators.ranking import top_n_rows, with_row_number
from playtrail.schemas import LISTEN_KEY
from playtrail.settings import TRAINING_CUTOFF
from playtrail.sources.listens import read_listens
from playtrail.storage.scratch import materialize, materialize_and_release

NUM_FACTORS = 16
# Top artists per user to pair with that user's other artists, and neighbours to keep per artist.
NUM_FAVOURITES = 8
NUM_NEIGHBOURS = 20

_RATINGS_PER_BLOCK = 5_000_000
_USER_ARTIST_KEY = ["user_no", "artist_no"]
_SCHEMA = "user_id string, rec_rank int, artist_id string, score double"


def compute_artist_recommendations(
    listens: DataFrame, count: int = 10, seed: int = 0
) -> DataFrame:
    """Return each user's top ``count`` unplayed artists, or all of them if there are fewer.

    ``score`` is the dot product of the user and artist latent factors.
    """
    play_counts = materialize(
        listens.groupBy("user_id", "artist_id").agg(F.count("*").alias("plays"))
    )
    if play_counts.isEmpty():
        return listens.sparkSession.createDataFrame([], _SCHEMA)
    users = _index_by_frequency(play_counts, "user")
    artists = _index_by_frequency(play_counts, "artist")
    indexed = broadcast_or_salted_join(
        play_counts, artists, ["artist_id"], ["user_id"]
    ).join(users, "user_id")
    # Materialize because ALS needs a retried task to read the same rows in the same order.
    ratings = materialize_and_release(
        indexed.select(*_USER_ARTIST_KEY, log1p("plays").alias("rating")), play_counts
    )
    user_factors, artist_factors = _fit_latent_factors(ratings, seed)

    # Add enough popular artists that ``count`` remain after removing those the user has played.
    candidate_limits = users.select("user_no", (col("count") + count).alias("depth"))
    popular = repeat_rows(candidate_limits, "depth", "artist_no").select(
        *_USER_ARTIST_KEY
    )
    candidates = materialize(
        _get_neighbour_candidates(ratings)
        .union(popular)
        .subtract(ratings[_USER_ARTIST_KEY])
    )

    artists_with_factors = materialize(
        artists.drop("count").join(artist_factors, "artist_no")
    )
    score = sum(
        col("taste")[i].cast("double") * col("traits")[i] for i in range(NUM_FACTORS)
    )
    candidates_with_factors = broadcast_or_salted_join(
        candidates, artists_with_factors, ["artist_no"], ["user_no"]
    ).join(users.join(user_factors, "user_no"), "user_no")
    order = [desc("score"), "artist_id"]
    recommendations = top_n_rows(
        candidates_with_factors.withColumn("score", score),
        order,
        count,
        ["user_no"],
        "rec_rank",
    )
    return recommendations.select("user_id", "rec_rank", "artist_id", "score")


def recommend_artists(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten artists per user, excluding those the user played before the cutoff."""
    columns = (*LISTEN_KEY, "artist_id")
    listens = read_listens(spark, data_dir, columns, having=columns)
    return compute_artist_recommendations(
        listens.where(col("start_time") < start_of_day(cutoff))
    )


def _index_by_frequency(play_counts: DataFrame, entity: str) -> DataFrame:
    """Index users or artists in descending order of their ``count`` of user-artist pairs."""
    frequencies = play_counts.groupBy(f"{entity}_id").count()
    return materialize(
        with_row_number(frequencies, [desc("count"), f"{entity}_id"], f"{entity}_no")
    )


def _fit_latent_factors(ratings: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the user factors (``taste``) and artist factors (``traits``)."""
    num_blocks = max(
        get_task_parallelism(ratings), math.ceil(ratings.count() / _RATINGS_PER_BLOCK)
    )
    model = ALS(
        userCol="user_no",
        itemCol="artist_no",
        implicitPrefs=True,
        rank=NUM_FACTORS,
        alpha=3.0,
        maxIter=6,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=seed,
    ).fit(ratings)
    user_factors = materialize(model.userFactors.toDF("user_no", "taste"))
    return user_factors, materialize(model.itemFactors.toDF("artist_no", "traits"))


def _get_neighbour_candidates(ratings: DataFrame) -> DataFrame:
    """Pair each user with the neighbours of every artist they have played."""
    favourites = top_n_rows(
        ratings, [desc("rating"), "artist_no"], NUM_FAVOURITES, ["user_no"]
    )
    cooccurrences = (
        ratings.join(
            favourites.select("user_no", col("artist_no").alias("neighbour")), "user_no"
        )
        .where(col("artist_no") != col("neighbour"))
        .groupBy("artist_no", "neighbour")
        .count()
    )
    neighbours = top_n_rows(
        cooccurrences, [desc("count"), "neighbour"], NUM_NEIGHBOURS, ["artist_no"]
    )
    candidates = broadcast_or_salted_join(
        ratings, materialize(neighbours), ["artist_no"], ["user_no"]
    )
    return candidates.select("user_no", col("neighbour").alias("artist_no"))
