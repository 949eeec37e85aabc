"""Tests for reconstructing threads from quoted text. All messages are synthetic."""

import random
import textwrap

from pyspark.sql.functions import col, lit

from kickabout.llm.queries import reply_ordered_conversations
from kickabout.llm.quotations import (
    link_quotes,
    split_quote_blocks,
    thread_conversations,
)
from tests.llm.support import SCHEMAS, prose, read_rows
from tests.support.tables import multiset, make_df, rows_of


def run_threading(spark, rows):
    return rows_of(thread_conversations(make_df(spark, rows, SCHEMAS["conversations"])))


def quoted(text):
    return textwrap.indent(text, "> ", lambda line: True)


def test_parses_quote_depth_outside_code_blocks_and_strips_attributions(spark):
    quote = "On Monday, Ann wrote:\n\n> Bo a écrit :\n>> a\n > > b\n>c"
    text = f"Yes.\n{quote}\n```\n>>> 1\n```\nShe wrote:\nno"
    ((blocks,),) = rows_of(spark.range(1).select(split_quote_blocks(lit(text))))
    assert [tuple(block.values()) for block in blocks] == [
        (0, "Yes.\n"),
        (2, " a\n b"),
        (1, "c"),
        (0, "```\n>>> 1\n```\nShe wrote:\nno"),
    ]


def test_links_each_quote_level_to_its_source_message(spark):
    texts = [
        "Shall we play?",
        "> shall we\n> PLAY\nAt six.",
        ">> Shall we play?\n> At six.\n> Huh",
    ]
    messages_df = make_df(spark, list(enumerate(texts)), "message int, text string")
    parsed_df = messages_df.withColumns(
        {"conv_id": lit(1), "blocks": split_quote_blocks(col("text"))}
    )
    links = {row[:3] for row in rows_of(link_quotes(parsed_df))}
    assert links == {(1, 1, 0), (1, 1, None), (2, 2, 0), (2, 1, 1), (2, 1, None)}


def test_reconstructs_random_trees_in_depth_first_order(spark):
    rng, rows, expected = random.Random(0), [], []
    parent_selectors = {
        1: lambda n: n - 1,
        2: lambda n: 0,
        None: lambda n: rng.choice([None, *range(n)]),
    }
    sizes = {1: 150, 2: 70, None: 60} | {
        conv_id: conv_id - 2 for conv_id in range(3, 13)
    }
    for conv_id, size in sizes.items():
        parents = [
            None,
            *map(parent_selectors.get(conv_id, parent_selectors[None]), range(1, size)),
        ]
        bodies = [
            f"{prose((conv_id, n), 12)}. {prose((n, conv_id, 0), 9)}!"
            for n in range(size)
        ]
        paths = []
        for n, parent in enumerate(parents):
            text = bodies[n]
            if parent is not None:
                nested_quote = (
                    ""
                    if parents[parent] is None
                    else f"\n{quoted(bodies[parents[parent]])}"
                )
                quote = quoted(textwrap.fill(bodies[parent], 30) + nested_quote)
                text = rng.choice(
                    [f"{text}\n\nAnn wrote:\n{quote}", f"{quote}\n\n{text}"]
                )
            rows.append((conv_id, n * 10, "user", text))
            paths.append([n] if parent is None else [*paths[parent], n])
        for position, (*ancestors, n) in enumerate(sorted(paths)):
            reply_to = ancestors[-1] * 10 if ancestors else None
            expected.append(
                (conv_id, position, len(ancestors), n * 10, reply_to, "user", bodies[n])
            )
    rng.shuffle(rows)
    assert multiset(run_threading(spark, rows)) == multiset(expected)


def test_reply_links_to_quoted_message_despite_shared_passages(spark):
    footer = (
        "Sent through the list of the Tuesday club, which you can leave at any time."
    )
    with_footer = [
        f"{line}\n{footer}"
        for line in ("Shall we play?", "Six is fine.", "Not for me.")
    ]
    reply = f"{quoted(with_footer[1])}\nGood."
    conversations = [
        [*with_footer, reply],
        [*with_footer, "Six is fine.", reply],
        [*with_footer, with_footer[1], with_footer[2], reply],
        ["Bring a ball.", *with_footer, f"> Bring a ball.\n{reply}"],
    ]
    rows = [
        (c, n, "user", t)
        for c, texts in enumerate(conversations)
        for n, t in enumerate(texts)
    ]
    parents = {
        row[0]: row[4] for row in run_threading(spark, rows) if row[6] == "Good."
    }
    assert parents == {0: 1, 1: 1, 2: 3, 3: 2}


def test_assigns_a_position_to_every_edge_case_message(spark):
    long_text = prose("long", 40_000).replace(" b", "\nb")
    rows = [
        (1, 0, "user", "> Said only later.\nFirst."),
        (1, 1, None, None),
        (1, 2, "user", "Said only later."),
        (1, 2, "user", "Said only later."),
        (1, None, "user", "> first"),
        (2, 0, "user", "> First."),
        (3, 0, "user", long_text),
        (3, 1, "user", f"{quoted(long_text)}\r\nAgreed.\r\n"),
    ]
    assert sorted(run_threading(spark, rows)) == [
        (1, 0, 0, 0, None, "user", "First."),
        (1, 1, 1, None, 0, "user", ""),
        (1, 2, 0, 1, None, None, ""),
        (1, 3, 0, 2, None, "user", "Said only later."),
        (1, 4, 0, 2, None, "user", "Said only later."),
        (2, 0, 0, 0, None, "user", ""),
        (3, 0, 0, 0, None, "user", long_text),
        (3, 1, 1, 1, 0, "user", "Agreed."),
    ]


def test_conversations_without_quotes_are_unchanged(spark, small_folder):
    columns = ("conv_id", "turn", "role", "text")
    result_df = reply_ordered_conversations(spark, small_folder).orderBy(
        "conv_id", "position"
    )
    input_rows = read_rows(small_folder, "conversations", *columns)
    assert rows_of(result_df.select(*columns)) == sorted(input_rows)
