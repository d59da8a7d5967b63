import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    create_documents_df,
    get_final_plan,
    edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows
from tickweave.llm.divergence import (
    jensen_shannon_distance,
    with_divergence_metrics,
    build_language_references,
)
from tickweave.llm.queries import divergence_verdicts

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
GERMAN_STOPWORDS = ["der", "die", "und", "zu", "den", "das", "von", "mit"]


def expected_counts(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def expected_js_distance(p_dist, q_dist):
    pairs = [*zip(p_dist, q_dist), *zip(q_dist, p_dist)]
    return math.sqrt(sum(p * math.log2(2 * p / (p + q)) for p, q in pairs if p) / 2)


def create_docs_with_lang(spark, rows):
    return create_documents_df(spark, rows, ", lang string")


@pytest.fixture(scope="module")
def references(spark):
    rows = [(n, generate_text(n, 300), "en") for n in range(20)] + [
        (n, generate_text(n, 300, GERMAN_STOPWORDS), "de") for n in range(20, 30)
    ]
    return build_language_references(
        create_docs_with_lang(
            spark, [*rows, (40, "tiny", "xx"), (41, None, "en"), (42, "a", None)]
        )
    )


def test_edge_case_counts_match_brute_force(spark, references):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c d b c d",
        "x\n \nx\n \nx \nx\r\n<b> 5% & $",
        "a b " * 40,
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    docs = with_conflicting_columns(
        create_docs_with_lang(
            spark, [(*row, [None, "en"][n % 2]) for n, row in enumerate(rows)]
        )
    )
    metrics_df = with_divergence_metrics(docs, references)
    assert_same_rows(
        metrics_df.select(COUNT_COLUMNS), [expected_counts(*row) for row in rows]
    )
    assert metrics_df.where("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_each_histogram_rejects_divergent_texts(spark, references):
    english = generate_text(100, 400)
    german = generate_text(101, 400, GERMAN_STOPWORDS)
    cases = [
        (english, "en", True, "en"),
        (generate_text(102, 50), "en", True, "en"),
        (generate_text(102, 49), "en", False, None),
        (german, "en", False, "en"),
        (german, None, True, "de"),
        (german, "xx", True, "de"),
        (
            " ".join(
                word if len(word) < 5 else word + "2024" for word in english.split()
            ),
            "en",
            False,
            "en",
        ),
    ]
    metrics_df = with_divergence_metrics(
        create_docs_with_lang(spark, [(n, *case[:2]) for n, case in enumerate(cases)]),
        references,
    )
    assert_same_rows(
        metrics_df.select("doc_id", "kept", "reference_lang"),
        [(n, *c[2:]) for n, c in enumerate(cases)],
    )

    reference = references.where("lang = 'en'").first()
    counts = Counter(english.split())
    frequencies = [counts[word] / 400 for word in reference.common_words]
    expected = expected_js_distance(
        [*frequencies, 1 - sum(frequencies)], reference.word_shares
    )
    assert metrics_df.where("doc_id = 0").first().word_distance == pytest.approx(
        expected
    )


def test_unlabelled_texts_use_nearest_reference_language(spark, either_size):
    # The languages are synthetic. Later ones have fewer words of reference text.
    stopwords_by_lang = {
        f"l{n}": [chr(97 + n) + word for word in GERMAN_STOPWORDS] for n in range(20)
    }
    rows = [
        (n, generate_text(n, 2000 - 20 * n, stopwords), lang)
        for n, (lang, stopwords) in enumerate(stopwords_by_lang.items())
    ]
    unlabelled_rows = [
        (n, generate_text(100 + n, 400, stopwords), [None, "xx"][n % 2])
        for n, stopwords in enumerate(stopwords_by_lang.values())
    ]
    docs = create_docs_with_lang(
        spark,
        [
            *unlabelled_rows,
            unlabelled_rows[19],
            (20, unlabelled_rows[19][1], "l0"),
            (21, None, None),
        ],
    )
    metrics_df = with_divergence_metrics(
        with_conflicting_columns(docs),
        build_language_references(create_docs_with_lang(spark, rows)),
    )
    expected = [(n, True, f"l{n}") for n in (*range(20), 19)] + [
        (20, False, "l0"),
        (21, False, None),
    ]
    assert_same_rows(metrics_df.select("doc_id", "kept", "reference_lang"), expected)


def test_js_distance_ranges_from_zero_to_one(spark):
    uniform = lit([0.5, 0.5])
    left = lit([1.0, 0.0])
    right = lit([0.0, 1.0])
    distances = (
        spark.range(1)
        .select(
            jensen_shannon_distance(uniform, uniform),
            jensen_shannon_distance(left, right),
        )
        .first()
    )
    assert tuple(distances) == (0.0, 1.0)


def test_only_base_rules_apply_without_references(spark):
    empty_references = build_language_references(create_docs_with_lang(spark, []))
    assert (
        with_divergence_metrics(
            create_docs_with_lang(spark, []), empty_references
        ).collect()
        == []
    )
    metrics_df = with_divergence_metrics(
        create_docs_with_lang(
            spark, [(1, generate_text(1, 60), "en"), (2, "short", "en")]
        ),
        empty_references,
    )
    assert_same_rows(metrics_df.select("doc_id", "kept"), [(1, True), (2, False)])


def test_sample_results_match_labels_without_python_udfs(spark, sample_dir):
    result_df = divergence_verdicts(spark, sample_dir)
    assert not any(
        keyword in get_final_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    actual = result_df.toArrow()
    assert_same_rows(
        actual.select(COUNT_COLUMNS),
        [
            expected_counts(*r)
            for r in read_table_rows(sample_dir, "documents", "doc_id", "text")
        ],
    )
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "quality"))
    eval_rows = [
        row
        for row in actual.to_pylist()
        if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert sum(labels[row["doc_id"]] == row["kept"] for row in eval_rows) >= 0.98 * len(
        eval_rows
    )
