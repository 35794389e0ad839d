"""Fuzzy matching of words at a Damerau-Levenshtein distance of one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    least,
    length,
    lit,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from chargelens.operators.joins import broadcast_if_small
from chargelens.storage.scratch import materialize


def _is_letter(text: Column, pos: Column) -> Column:
    return ~substr(text, pos, lit(1)).between("0", "9")


def find_one_edit_pairs(words: DataFrame, group_col: str, word_col: str) -> DataFrame:
    """Pair each row (`left`) with every row in its group (`right`) whose word is one edit away.

    An edit inserts, deletes or substitutes a letter, or transposes two adjacent letters. Digits are
    never edited, since they distinguish same-named entities. Words must be unique within a group.

    To avoid comparing all pairs, words are self-joined on a deletion variant (`rest`): the word
    itself or the word with one letter deleted. Alphabet size and word length therefore bound the
    matches per join key. Nearly all variants belong to a single word, so these are pruned by
    counting their hashes before any full rows are shuffled.
    """
    text, pos = col(word_col), col("place")
    variant = concat(F.left(text, pos - 1), substr(text, pos + 1))
    variants = words.withColumn("place", explode(sequence(lit(0), length(text))))
    # Emit the hash from a generator so the joins' null filters do not recompute it.
    variants = variants.withColumn("hash", explode(array(xxhash64(group_col, variant))))
    shared_hashes = materialize(
        variants.groupBy("hash").count().filter("count > 1"), "shared-rests"
    )
    variants = materialize(
        variants.join(
            broadcast_if_small(shared_hashes), "hash", "left_semi"
        ).withColumns(
            {"rest": variant, "dropped": when(pos > 0, substr(text, pos, lit(1)))}
        ),
        "rests",
    ).filter((pos == 0) | _is_letter(text, pos))
    join_keys = ["hash", group_col, "rest"]

    def build_join_side(name: str) -> DataFrame:
        row = struct(*words.columns).alias(name)
        return variants.select(
            *join_keys, row, struct(pos, "dropped").alias(f"{name}_edit")
        )

    left = col("left_edit")
    right = col("right_edit")
    is_insertion_or_deletion = (left.place == 0) | (right.place == 0)
    is_substitution = left.place == right.place
    is_adjacent_move = (F.abs(left.place - right.place) == 1) & (
        left.dropped == right.dropped
    )
    is_swap = is_adjacent_move & _is_letter(col("rest"), least(left.place, right.place))
    return (
        build_join_side("left")
        .join(build_join_side("right"), join_keys)
        .filter(col("left")[word_col] != col("right")[word_col])
        .filter(is_insertion_or_deletion | is_substitution | is_swap)
        .select("left", "right")
        .distinct()
    )
