"""Reply threads: from each comment up to the top, whatever the depth."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What marks a parent link to a comment; links to the post itself start otherwise.
COMMENT_LINK = "t1_"


def first_parents(kept_comments: DataFrame) -> DataFrame:
    """``comment_id, post_id, parent_id`` of each comment's first observation."""
    first = F.min_by(F.struct("post_id", "parent_id"), F.struct("batch_id", "seq"))
    return kept_comments.groupBy(F.col("id").alias("comment_id")).agg(first.alias("first")).select("comment_id", "first.*")


def with_parents(first: DataFrame) -> DataFrame:
    """``comment_id, post_id, parent_comment_id, parent_missing``: the parent
    is a stored comment of the same post, else NULL and, if there should be
    one, missing."""
    is_reply = F.coalesce(F.startswith("parent_id", F.lit(COMMENT_LINK)), F.lit(False))
    replies = first.select(
        "comment_id", "post_id", is_reply.alias("is_reply"),
        F.when(is_reply, F.substr("parent_id", F.lit(len(COMMENT_LINK) + 1))).alias("wanted"),
    )
    stored = first.select(F.col("comment_id").alias("parent_comment_id"), F.col("post_id").alias("of_post"))
    found = replies.join(
        stored, (F.col("wanted") == F.col("parent_comment_id")) & (F.col("post_id") == F.col("of_post")), "left"
    )
    return found.select(
        "comment_id", "post_id", "parent_comment_id",
        (F.col("is_reply") & F.col("parent_comment_id").isNull()).alias("parent_missing"),
    )


def climb(links: DataFrame, write: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``id, top, steps``: where each node of ``links (id, up)`` ends when it
    goes up until there is no ``up``, and after how many steps.

    Every round doubles how far a node has looked, so a chain of any length
    takes a logarithmic number of rounds.  A chain that is not finished has a
    node that the next round finishes.  So once a round finishes none, all the
    nodes left go round in a loop or lead into one; they get no ``top``.
    ``write`` stores a round's small rows and reads them back."""
    is_top = F.col("up").isNull()
    nodes = write(links.select("id", F.when(is_top, F.col("id")).alias("top"), "up", F.when(is_top, 0).otherwise(1).cast("long").alias("steps")))
    left = nodes.where("top IS NULL").count()
    while left:
        above = nodes.select(
            F.col("id").alias("up"), F.col("top").alias("up_top"), F.col("up").alias("up_up"), F.col("steps").alias("more")
        )
        climbed = nodes.where("top IS NULL").join(above, "up").select(
            "id", F.col("up_top").alias("top"), F.col("up_up").alias("up"), (F.col("steps") + F.col("more")).alias("steps")
        )
        nodes = write(nodes.where("top IS NOT NULL").unionByName(climbed))
        before, left = left, nodes.where("top IS NULL").count()
        if left == before:
            break
    return nodes.select("id", "top", F.when(F.col("top").isNotNull(), F.col("steps")).alias("steps"))
