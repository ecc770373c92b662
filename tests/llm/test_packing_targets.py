"""The source proportions of packed sequences."""

import pytest

from tickerpulse.llm import packing


def mixture(spark, tokenizer, **options):
    """Tokens of each source in each full sequence, in order.  Texts are made up."""
    sizes = {"news": 60, "forum": 30, "books": 10}
    docs = [(s, f"{s} item {i} " + "word and more " * (i % 7)) for s, n in sizes.items() for i in range(n * 4)]
    docs = spark.createDataFrame([(i, text, s) for i, (s, text) in enumerate(docs)], "doc_id long, text string, source string")
    pieces = packing.pack(docs, tokenizer, sequence_tokens=128, window_sequences=1, **options).join(docs, "doc_id")
    held = pieces.groupBy("sequence_id").pivot("source", list(sizes)).sum("length").na.fill(0).orderBy("sequence_id").toPandas()
    return held[held[list(sizes)].sum(axis=1) == 128][list(sizes)].reset_index(drop=True), pieces.groupBy("source").sum("length").toPandas()


def test_every_sequence_has_the_corpus_proportions(spark, tokenizer):
    held, sizes = mixture(spark, tokenizer)
    total = sizes.set_index("source")["sum(length)"]
    assert len(held) > 40
    assert ((held - 128 * total[held.columns] / total.sum()).abs() <= 2).all(axis=None)


def test_every_sequence_meets_the_targets_until_a_source_runs_out(spark, tokenizer):
    held, _ = mixture(spark, tokenizer, targets={"books": 0.25, "forum": 0.5})
    mixed = held[held["books"].iloc[::-1].cumsum().iloc[::-1] > 32]
    mixed = mixed[mixed["forum"].iloc[::-1].cumsum().iloc[::-1] > 64]
    assert len(mixed) > 10
    assert ((mixed - [32, 64, 32]).abs() <= 2).all(axis=None)
    with pytest.raises(ValueError):
        mixture(spark, tokenizer, targets={"books": 0.9, "forum": 0.5})
