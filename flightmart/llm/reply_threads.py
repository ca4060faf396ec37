"""Reconstruct reply threads from messages that quote each other, using only built-in Spark functions.

Quoted sentences are hashed and joined to the first message in the conversation that contains them unquoted. A
message's parent is the one it quotes at the lowest quote level, with ties broken by most quoted characters and then
by latest turn. There are no per-conversation windows or unbounded arrays, so a huge conversation does not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.llm import quotations
from flightmart.llm.workspace import Workspace, persist_result

MIN_QUOTE_CHARACTERS = 8
TURNS_PER_PART = 512
# Sentinel that sorts messages with a null turn last, so they can never be a parent.
_NO_TURN = 1 << 62
_MESSAGE_KEY = ["conversation", "message"]


def link_replies(
    messages: DataFrame, min_quote_characters: int = MIN_QUOTE_CHARACTERS
) -> DataFrame:
    """Link each message (``conv_id``, ``turn``, ``role``, ``text``) to its parent and strip quoted text.

    A message that quotes no earlier turn in its conversation starts a new thread. Duplicate rows are dropped, but
    distinct messages with the same turn are all kept. Null text is treated as empty, null ``conv_id`` values form
    one conversation, null turns sort last, and null roles are preserved. Other columns are ignored.

    Args:
        min_quote_characters: minimum sentence length to match on; shorter ones are too common to identify a source.

    Returns:
        One row per message: ``conv_id``, ``turn``, ``role``, ``text`` without quotations, ``reply_to`` (the parent's
        turn, or null), ``thread`` (the root's turn) and ``depth`` (the distance from the root).
    """
    columns = [
        F.col("conv_id"),
        F.col("turn").cast("long"),
        F.col("role").cast("string"),
        F.col("text").cast("string"),
    ]
    turn_order = F.coalesce("turn", F.lit(_NO_TURN)).alias("place")
    deduplicated = (
        messages.select(*columns)
        .distinct()
        .withColumn("conversation", F.struct("conv_id"))
        .withColumn(
            "message",
            F.struct(
                turn_order, F.xxhash64("role", F.isnull("role"), "text").alias("digest")
            ),
        )
        .withColumn("text", quotations.strip_attributions(F.col("text")))
    )
    with Workspace(messages.sparkSession) as workspace:
        deduplicated = workspace.keep(deduplicated)
        parents = workspace.keep(
            _find_parents(deduplicated, min_quote_characters, workspace)
        )
        return persist_result(
            deduplicated.join(
                _resolve_thread_roots(parents, workspace), _MESSAGE_KEY, "left"
            ).select(
                "conv_id",
                "turn",
                "role",
                quotations.strip_quoted_lines(F.col("text")).alias("text"),
                F.col("parent.place").alias("reply_to"),
                F.coalesce("ancestor.place", "turn").alias("thread"),
                F.coalesce("depth", F.lit(0)).alias("depth"),
            )
        )


def format_conversations(
    linked_messages: DataFrame, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Aggregate the output of :func:`link_replies` into conversations, ordered by thread with parents before replies.

    Within a thread, messages are sorted by depth, turn, role and text. A conversation whose turns exceed
    ``part_turns`` is split into multiple rows of at most about that many messages, sortable by ``part``.

    Returns:
        ``conv_id``, ``part``, ``n_messages``, ``n_replies``, the ``messages`` (``turn``, ``role``, ``content``,
        ``reply_to``) and their ``text`` in ChatML format, where a null role is rendered as "unknown".
    """
    bucket_exprs = ("coalesce(thread, 0)", "depth", "coalesce(turn, reply_to, 0)")
    buckets = F.array(*(F.expr(f"{expr} div {part_turns}") for expr in bucket_exprs))
    bucketed = linked_messages.withColumn(
        "key", F.struct("conv_id", buckets.alias("blocks"))
    )
    # A bucket can only overflow when messages share a turn. Split such buckets by depth and then by a hash salt.
    skewed_keys = bucketed.groupBy("key").count().where(F.col("count") > part_turns)
    sub_bucket = F.array(
        "depth",
        F.pmod(F.xxhash64("turn", "role", "text"), F.ceil(F.col("count") / part_turns)),
    )
    part = F.concat(
        "key.blocks",
        F.when(F.col("count").isNotNull(), sub_bucket).otherwise(
            F.array(F.lit(0), F.lit(0))
        ),
    )

    sort_keys = [
        F.coalesce(name, F.lit(_NO_TURN)).alias(name)
        for name in ("thread", "depth", "turn")
    ]
    message = F.struct(
        "turn", "role", F.col("text").alias("content"), "reply_to"
    ).alias("message")
    conversations = (
        bucketed.join(persist_result(skewed_keys), "key", "left")
        .groupBy("conv_id", part.alias("part"))
        .agg(
            F.count("*").alias("n_messages"),
            F.count("reply_to").alias("n_replies"),
            F.sort_array(F.collect_list(F.struct(*sort_keys, message)))[
                "message"
            ].alias("messages"),
        )
    )
    return conversations.withColumn(
        "text", F.array_join(F.transform("messages", _to_chatml), "")
    )


def _to_chatml(message: Column) -> Column:
    role = F.coalesce(message["role"], F.lit("unknown"))
    return F.concat(
        F.lit("<|im_start|>"),
        role,
        F.lit("\n"),
        message["content"],
        F.lit("<|im_end|>\n"),
    )


def _find_parents(
    messages: DataFrame, min_characters: int, workspace: Workspace
) -> DataFrame:
    """Return the ``parent`` of each message that quotes an earlier one."""
    sentence_hashes = workspace.keep(
        messages.select(
            *_MESSAGE_KEY, quotations.parse_quote_lines(F.col("text")).alias("lines")
        )
        .select(*_MESSAGE_KEY, F.inline(quotations.group_into_passages(F.col("lines"))))
        .select(
            *_MESSAGE_KEY,
            "level",
            F.explode(quotations.split_sentences(F.col("passage"))).alias("sentence"),
        )
        .withColumn("sentence", quotations.normalise_sentence(F.col("sentence")))
        .select(
            *_MESSAGE_KEY,
            "level",
            F.xxhash64("sentence").alias("hash"),
            F.length("sentence").alias("characters"),
        )
    ).where(F.col("characters") >= min_characters)
    originals = (
        sentence_hashes.where("level = 0")
        .groupBy("conversation", "hash")
        .agg(F.min("message").alias("parent"))
    )
    matched_quotes = sentence_hashes.where("level > 0").join(
        workspace.keep(originals), ["conversation", "hash"]
    )
    candidates = (
        matched_quotes.where("parent.place < message.place")
        .groupBy(*_MESSAGE_KEY, "parent", "level")
        .agg(F.sum("characters").alias("characters"))
    )
    best_candidate = F.max(
        F.struct((-F.col("level")).alias("nearness"), "characters", "parent")
    )
    return candidates.groupBy(*_MESSAGE_KEY).agg(
        best_candidate["parent"].alias("parent")
    )


def _resolve_thread_roots(parents: DataFrame, workspace: Workspace) -> DataFrame:
    """Add each reply's root ``ancestor`` and ``depth`` by pointer jumping, doubling the distance per iteration."""
    ancestors = parents.withColumns(
        {
            "ancestor": F.col("parent"),
            "depth": F.lit(1).cast("long"),
            "moved": F.lit(True),
        }
    )
    while ancestors.where("moved").count():
        next_hops = ancestors.select("conversation", "message", "ancestor", "depth")
        next_hops = next_hops.toDF("conversation", "ancestor", "next", "further")
        ancestors = workspace.keep(
            ancestors.join(next_hops, ["conversation", "ancestor"], "left").select(
                *_MESSAGE_KEY,
                "parent",
                F.coalesce("next", "ancestor").alias("ancestor"),
                (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth"),
                F.col("next").isNotNull().alias("moved"),
            )
        )
    return ancestors
