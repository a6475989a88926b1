import zlib

from cohortloom.llm import jobs
from cohortloom.llm.language import identify_language, learn_dictionaries
from tests.helpers import assert_rows, data_folder
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, TextGenerator, sample

LABELLED_TEXT_SCHEMA = "lang string, text string"
ENGLISH_TEXT = "the weather is fine today and we are going to walk through the woods with the children"
DUTCH_TEXT = (
    "het weer is vandaag mooi en wij gaan met de kinderen door het bos wandelen"
)


def test_job_is_accurate_on_held_out_documents(spark):
    labels = dict(sample("documents", "doc_id", "lang", scale="sf0.1"))
    rows = jobs.document_languages(spark, data_folder("sf0.1")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.97


def test_handles_non_alphabetic_text_low_margins_and_ties(frame):
    dictionaries = learn_dictionaries(
        frame(LABELLED_TEXT_SCHEMA, [("nl", DUTCH_TEXT), ("en", ENGLISH_TEXT)])
    )
    texts = [
        "WE ARE GOING TO WALK, THROUGH THE WOODS!",
        "wij gaan met de kinderen door het bos",
        "ж",
    ]
    texts += [None, "", "1 + 2 😀"]
    result_df = identify_language(
        frame(DOCS_SCHEMA, list(enumerate(texts)) * 2), dictionaries
    )
    expected = [(0, "en", "en"), (1, "nl", "nl"), (2, "en", "und")] + [
        (n, "und", "und") for n in (3, 4, 5)
    ]
    assert_rows(result_df.select("doc_id", "closest", "language"), expected * 2)
    assert_rows(result_df.filter("doc_id >= 2").select("score").distinct(), [(0.0,)])


def test_long_text_is_not_truncated(frame):
    dictionaries = {"en": ENGLISH_TEXT.encode(), "nl": DUTCH_TEXT.encode()}
    assert (
        identify_language(
            frame(DOCS_SCHEMA, [(1, "1" * 3_000_000 + DUTCH_TEXT)]), dictionaries
        )
        .first()
        .closest
        == "nl"
    )


def test_handles_zero_or_one_dictionary(frame):
    docs = frame(DOCS_SCHEMA, enumerate(EDGE_CASE_TEXTS))
    assert_rows(
        identify_language(docs, {}).select("closest", "score").distinct(),
        [("und", 0.0)],
    )
    single_language_df = (
        identify_language(docs, {"en": b" a "}).select("closest", "score").distinct()
    )
    assert_rows(single_language_df, [("und", 0.0), ("en", 1.0)])


def test_sample_is_bounded_and_ignores_order_duplicates_and_invalid_rows(frame):
    rows = [("en", f"{ENGLISH_TEXT} {'x' * n}") for n in range(50)] + [
        ("de", "das wetter ist gut " * 1000)
    ]
    noisy_rows = [
        *rows[::-1],
        *rows[:20],
        (None, ENGLISH_TEXT),
        ("fr", None),
        ("de", "123"),
    ]
    clean_result, noisy_result = (
        learn_dictionaries(
            frame(LABELLED_TEXT_SCHEMA, data), excerpts=5, excerpt_chars=40
        )
        for data in (rows, noisy_rows)
    )
    assert clean_result == noisy_result and list(clean_result) == ["en", "de"]
    assert len(clean_result["en"]) <= 5 * 41 + 1 and len(clean_result["de"]) == 42


def test_many_duplicate_or_blank_rows_do_not_affect_dictionaries(spark, frame):
    generator = TextGenerator(3)
    unique_df = frame(
        "text string, lang string",
        [(generator.text(20), lang) for lang in ("xx", "yy") for _ in range(30)],
    )
    duplicates_df = spark.range(50_000).selectExpr(
        "'same again' AS text", "'xx' AS lang"
    )
    blank_df = spark.range(50_000).selectExpr("'' AS text", "'yy' AS lang")
    expected = learn_dictionaries(unique_df.union(duplicates_df.limit(1)), excerpts=20)
    assert (
        learn_dictionaries(unique_df.union(duplicates_df).union(blank_df), excerpts=20)
        == expected
    )
