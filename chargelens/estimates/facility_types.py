"""Facility type prediction from a station's name, network, ports and connectors.

The model is a decision list (Yarowsky, "Decision lists for lexical ambiguity resolution", 1994).
Each token maps to its most frequent label, and a station gets the label of its most reliable
token. The rules are stored in a table and scoring is a join, so the model scales to any number of
labels and tokens without changing behaviour.
"""

import logging
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    log2,
    lower,
    replace,
    struct,
    upper,
    when,
)

from chargelens.functions.measures import PORT_TIERS, ports
from chargelens.functions.text import all_matches
from chargelens.operators.joins import measure_and_broadcast_if_small
from chargelens.storage.tables import Table

log = logging.getLogger(__name__)

TEST_FROM = date(2025, 1, 1)
# Smoothing: add this many misses to every rule to down-weight rare tokens that match by chance.
ASSUMED_MISSES = 10
# Every station has this token, so its rule predicts the majority class and acts as the fallback.
ALL_STATIONS_KEY = ""


@dataclass(frozen=True)
class Accuracy:
    """Test set accuracy of the model and of the majority-class baseline."""

    test_rows: int
    accuracy: float | None
    baseline_accuracy: float | None


def role(test_start_date: date) -> Column:
    """Assign each row to the train, test or unlabelled split.

    Recent openings are held out because the model will be applied to future stations.
    """
    return (
        when(col("facility_type").isNull(), "unlabelled")
        .when(col("open_date") >= test_start_date, "test")
        .otherwise("train")
    )


def tokens() -> Column:
    """Tokenize the station name and add one token each for network, port buckets and connectors."""

    def empty_if_null(column: str) -> Column:
        return coalesce(column, lit(""))

    def bucket_ports(tier: str) -> Column:
        return ceil(log2(greatest(ports(tier), lit(0)) + 1.0))

    name_tokens = all_matches(lower(empty_if_null("station_name")), r"\p{L}+")
    attribute_tokens = array(
        concat(lit("network="), empty_if_null("ev_network")),
        concat_ws("/", lit("ports"), *map(bucket_ports, PORT_TIERS)),
        concat(
            lit("plugs="), replace(upper(empty_if_null("ev_connector_types")), lit(" "))
        ),
        lit(ALL_STATIONS_KEY),
    )
    return array_union(name_tokens, attribute_tokens)


def train(labelled_stations: DataFrame) -> DataFrame:
    """Learn one rule per `token`: its most frequent `label` and a `reliability` score.

    Ties go to the label that sorts first.
    """
    counts = labelled_stations.select(explode(tokens()).alias("token"), "facility_type")
    counts = counts.groupBy("token", col("facility_type").alias("label")).count()
    return counts.groupBy("token").agg(
        F.min(struct(-col("count"), "label"))["label"].alias("label"),
        (F.max("count") / (F.sum("count") + ASSUMED_MISSES)).alias("reliability"),
    )


def score(stations: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a `predicted_type` column, which is null if no rule matches.

    To score a later load, pass the saved model table as `rules`.
    """
    tokenized = stations.withColumn("_tokens", tokens())
    predictions = (
        tokenized.select("_tokens")
        .distinct()
        .withColumn("token", explode("_tokens"))
        .join(measure_and_broadcast_if_small(rules), "token")
        .groupBy("_tokens")
        .agg(
            F.min(struct(-col("reliability"), "label"))["label"].alias("predicted_type")
        )
    )
    scored = tokenized.join(
        measure_and_broadcast_if_small(predictions), "_tokens", "left"
    )
    return scored.select(*stations.columns, "predicted_type")


def predict_facility_types(
    stations: DataFrame,
    target: Table,
    model_location: str,
    test_start_date: date = TEST_FROM,
) -> Accuracy:
    """Train and save the model, write a prediction for every row and evaluate on the test set."""
    stations = stations.withColumn("role", role(test_start_date))
    model = Table(stations.sparkSession, model_location)
    model.replace(train(stations.filter("role = 'train'")))
    scored = score(stations, model.read())
    target.replace(scored.select("id", "facility_type", "role", "predicted_type"))

    fallback_rule = model.read().filter(col("token") == ALL_STATIONS_KEY).first()
    accuracy_exprs = [
        avg((col("facility_type") == prediction).cast("double"))
        for prediction in (
            col("predicted_type"),
            lit(fallback_rule and fallback_rule.label),
        )
    ]
    accuracy = Accuracy(
        *target.read().filter("role = 'test'").agg(count("*"), *accuracy_exprs).first()
    )
    target.add_notes(**asdict(accuracy))
    log.info("%s: %s", target.location, accuracy)
    return accuracy
