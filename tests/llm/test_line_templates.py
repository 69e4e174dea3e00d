"""Test template-based line removal against hand-computed cases and a reference implementation."""

import random
import re
from collections import Counter, defaultdict

import pytest

from peerbench.llm import queries
from peerbench.llm.line_templates import (
    TemplateRules,
    drop_recurring_lines,
    find_recurring_templates,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    clashing_columns_preserved,
    make_text,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_final_plan, make_df, rows


def get_line_template(line):
    tokens = re.findall(r"[^ \t-\r]+", line)
    masked = ["<*>" if re.search(r"[0-9@]|://", token) else token for token in tokens]
    return (len(tokens), *masked[:2]), tuple(
        tokens if set(masked) == {"<*>"} else masked
    )


def reference_repeated_lines(texts, rules):
    """Map each text to its line numbers in long spans seen in an earlier text, by brute force."""
    first_text_by_span = {}
    repeated = defaultdict(set)
    for text in texts:
        lines = [re.findall(r"[^ \t-\r]+", line) for line in text.split("\n")]
        non_blank = [
            (i, len(line), " ".join(line)) for i, line in enumerate(lines) if line
        ]
        for start in range(len(non_blank)):
            span_hash, length, line_numbers = 0, 0, []
            for i, n_tokens, line in non_blank[start:]:
                span_hash = hash((span_hash, line))
                length = length + n_tokens
                line_numbers.append(i)
                if (
                    length > rules.max_short_tokens
                    and first_text_by_span.setdefault(span_hash, text) != text
                ):
                    repeated[text].update(line_numbers)
    return repeated


def reference_cleaned_texts(texts, rules=TemplateRules()):
    texts_by_template = defaultdict(set)
    for text in texts:
        for line in text.split("\n"):
            texts_by_template[get_line_template(line)].add(text)
    support = Counter()
    for (leaf, template), matching_texts in texts_by_template.items():
        support.update(
            {(leaf, *field): len(matching_texts) for field in enumerate(template)}
        )

    cores_by_template = defaultdict(list)
    texts_by_core = defaultdict(set)
    for (leaf, template), matching_texts in texts_by_template.items():
        literals = [
            (leaf, i, token) for i, token in enumerate(template) if token != "<*>"
        ]
        frequent = [
            field for field in literals if support[field] >= rules.min_documents
        ]
        frequent.sort(key=support.get)
        sizes = [
            n
            for n in range(1, len(frequent) + 1)
            if n / len(literals) >= rules.similarity
        ]
        if sizes:
            n_extra = len(frequent) - sizes[0]
            subsets = [
                frequent[:start] + frequent[start + n_extra :]
                for start in range(sizes[0] + 1)
            ]
            cores_by_template[leaf, template] = [
                frozenset(core) for core in (frequent, *subsets)
            ]
        for core in cores_by_template[leaf, template]:
            texts_by_core[core] |= matching_texts

    repeated = reference_repeated_lines(texts, rules)
    seen = set()

    def should_keep_line(text, line_number, line):
        leaf, template = get_line_template(line)
        cores = {
            c
            for c in cores_by_template[leaf, template]
            if len(texts_by_core[c]) >= rules.min_documents
        }
        is_first_long_line = len(template) > rules.max_short_tokens and seen.isdisjoint(
            cores
        )
        seen.update(cores)
        return line_number not in repeated[text] and (not cores or is_first_long_line)

    return [
        "\n".join(
            line
            for i, line in enumerate(text.split("\n"))
            if should_keep_line(text, i, line)
        )
        for text in texts
    ]


def noisy_page(number):
    # Synthetic comment header and log output around a unique paragraph.
    name = make_text(1000 + number, 1)
    header = f"Posted by {name} in the general forum"
    return f"{header}\n{make_text(number, 30)}\n\n10:{number} INFO request from 10.0.0.{number} served"


def test_lines_that_differ_in_variable_fields_share_a_template(spark):
    docs = documents(spark, map(noisy_page, range(8)))
    assert_same_rows(
        find_recurring_templates(docs),
        [
            ("Posted by <*> in the general forum", 8, 8),
            ("<*> INFO request from <*> served", 8, 8),
        ],
    )
    assert_same_rows(
        drop_recurring_lines(docs),
        [(n, make_text(n, 30) + "\n", 4, 2) for n in range(8)],
    )


def make_bylines(count, suffix):
    # Synthetic comment headers, drawn from 1,000 first and 1,000 last names.
    rng = random.Random(count)
    first_names = make_text(1, 1000).split()
    last_names = make_text(2, 1000).split()
    names = (
        f"{rng.choice(first_names)} {rng.choice(last_names)}" for _ in range(count)
    )
    return [f"Posted by {name} {suffix}\n{i}" for i, name in enumerate(names)]


@pytest.mark.parametrize("count", [100, 5000, 50_000])
def test_detects_two_word_variable_fields_at_any_corpus_size(spark, count):
    docs = documents(spark, make_bylines(count, "in the general discussion forum"))
    assert_same_rows(
        drop_recurring_lines(docs), [(n, str(n), 2, 1) for n in range(count)]
    )


def test_finds_rare_templates_sharing_a_leaf_with_a_frequent_template(spark):
    notice = "Posted by mistake and since taken down for good"
    texts = make_bylines(20_000, "in the general discussion forum")
    texts += make_bylines(6, "on the tiny gardening blog")
    texts += [f"{notice}\nPosted by {make_text(seed, 7)}" for seed in range(10, 15)]
    expected = [
        ("Posted by <*> <*> in the general discussion forum", 20_000, 20_000),
        ("Posted by <*> <*> on the tiny gardening blog", 6, 6),
        (notice, 5, 5),
    ]
    assert_same_rows(find_recurring_templates(documents(spark, texts)), expected)


def test_preserves_non_boilerplate_lines(spark):
    same_prefix = [f"It was {make_text(seed, 4)}" for seed in range(20)]
    table_rows = [f"{n} {n * 7} {n * 9}" for n in range(20)]
    below_threshold = [f"{make_text(seed, 9)}\nSee you next week" for seed in range(4)]
    repeated_within_doc = ["\n".join(["la la la"] * 30)]
    duplicates = [f"{make_text(50, 9)}\n{make_text(51, 9)}"] * 10
    texts = (
        same_prefix + table_rows + below_threshold + repeated_within_doc + duplicates
    )
    result = drop_recurring_lines(documents(spark, texts))
    assert_same_rows(result.select("doc_id", "text"), enumerate(texts))


def test_sample_documents_match_reference_implementation(spark, small):
    ids, texts = zip(*sorted(read_sample_rows(small, "documents", ["doc_id", "text"])))
    result = queries.texts_without_boilerplate(spark, small)
    assert_same_rows(
        result.select("doc_id", "text"), zip(ids, reference_cleaned_texts(texts))
    )
    assert result.where("n_dropped > 0").count() > 100
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result))


def test_removes_template_present_in_every_document_with_shuffle_joins(
    spark, as_if_large
):
    texts = [noisy_page(number) for number in range(300)]
    result = drop_recurring_lines(documents(spark, texts).repartition(5))
    assert_same_rows(
        result.select("doc_id", "text"), enumerate(reference_cleaned_texts(texts))
    )


def test_keeps_first_passage_occurrence_and_drops_all_footers_and_logs(
    spark, as_if_large
):
    passage = "\n".join(make_text(100 + i, 10) for i in range(5))
    short_footer = make_text(200, 49)
    # Synthetic log output: long, but every line has the same template.
    log = "\n".join(f"10:{minute} INFO request served" for minute in range(30))
    ids = [None, *range(1, 18)]
    bodies = {doc_id: make_text(doc_id or 0, 8) for doc_id in ids}
    shared = {
        doc_id: [passage, short_footer, log][i % 3] for i, doc_id in enumerate(ids)
    }
    records = [(n, f"{shared[n]}\n{bodies[n]}\n{shared[n]}") for n in ids]
    docs = make_df(spark, [*records, *records, (0, None)], DOCUMENT_SCHEMA).repartition(
        5
    )

    result = drop_recurring_lines(docs, passage_tokens=50)
    expected = bodies | {3: f"{passage}\n{bodies[3]}"}
    assert_same_rows(
        result.select("doc_id", "text"),
        [*expected.items(), *expected.items(), (0, None)],
    )
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result))
    assert rows(drop_recurring_lines(docs.limit(0), passage_tokens=50)) == []


@pytest.mark.parametrize("passage_tokens", [None, 50])
def test_deduplicates_passages_shared_by_two_to_four_texts(
    spark, as_if_large, passage_tokens
):
    span = [make_text(300 + i, length) for i, length in enumerate([3, 20, 20, 20, 2])]
    # Each case is (shared lines, number of texts, lines retained in texts after the first).
    cases = [
        ([make_text(200, 51)], 2, []),
        ([make_text(201, 150)], 4, []),
        ([*span[:2], "", *span[2:]], 3, [""]),
        ([make_text(202, 50)], 4, [make_text(202, 50)]),
        (
            [make_text(203, 25), make_text(204, 25)],
            2,
            [make_text(203, 25), make_text(204, 25)],
        ),
        (span[::-1], 1, []),
    ]
    texts, expected = [], []
    for shared, count, remaining in cases:
        for retained in [shared, *[remaining] * (count - 1)]:
            unique_line = make_text(len(texts), 7 + len(texts))
            texts.append("\n".join([unique_line, *shared, unique_line]))
            expected.append(
                (
                    "\n".join([unique_line, *retained, unique_line]),
                    len(shared) - len(retained),
                )
            )

    docs = documents(spark, texts * 2)
    result = drop_recurring_lines(
        docs.union(docs).repartition(5), passage_tokens=passage_tokens
    )
    expected_rows = [(doc_id, *row) for doc_id, row in enumerate(expected * 2)]
    assert_same_rows(result.select("doc_id", "text", "n_dropped"), expected_rows * 2)


def test_keeps_first_occurrence_of_frequent_near_duplicate_long_line(spark):
    line = make_text(200, 60)
    texts = [f"{n}\n{line} {make_text(n // 6, 1)}" for n in range(8)]
    result = drop_recurring_lines(documents(spark, texts)).select("doc_id", "text")
    assert_same_rows(result, [(0, texts[0]), *((n, str(n)) for n in range(1, 8))])


def test_handles_edge_case_rows(spark):
    footer = "All rights reserved."
    long_line = make_text(99, 100_000)
    records = [
        (doc_id, f"{make_text(doc_id, 5)}\n{footer}") for doc_id in range(10, 15)
    ]
    edge_cases = {
        (1, None): (1, None, 0, 0),
        (2, ""): (2, "", 1, 0),
        (3, footer): (3, "", 1, 1),
        (None, f"no id\r\n  {footer}\r\n"): (None, "no id\r\n", 3, 1),
        (4, f"{footer}\nfirst"): (4, "first", 2, 1),
        (4, "second\nAll\trights  reserved. "): (4, "second", 2, 1),
        (5, long_line + f"\n{footer}" * 20_000): (5, long_line, 20_001, 20_000),
    }
    docs = make_df(spark, [*records, *edge_cases, *edge_cases], DOCUMENT_SCHEMA)
    docs = with_clashing_columns(docs, "n_lines", "dropped")
    result = drop_recurring_lines(docs)
    actual = result.where("doc_id IS NULL OR doc_id < 10")
    assert_same_rows(
        actual.select("doc_id", "text", "n_lines", "n_dropped"),
        [*edge_cases.values()] * 2,
    )
    assert clashing_columns_preserved(result)
    assert rows(drop_recurring_lines(docs.limit(0))) == []
