"""Lexicon scoring: the hand-computed cases, and agreement with a plain
Python version of the same rules over every stored item text."""

import string
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tickerpulse.jobs import scoring as scoring_jobs
from tickerpulse.operators import lexicon as L
from tickerpulse.sources.tables import read_table

# An invented lexicon for the hand-computed cases.
LEXICON = [
    ("good", 2.0, "valence"),
    ("great", 3.0, "valence"),
    ("love", 3.0, "valence"),
    ("bad", -2.5, "valence"),
    ("very", None, "booster"),
    ("slightly", None, "dampener"),
    ("not", None, "negator"),
]

CASES = [
    ("is on the list", 0.0),
    ("looks good", 0.4588),
    ("slightly good", 0.4033),
    ("is not good", -0.357),
    ("is very GREAT!!", 0.7657),
    ("was good but I feel bad", -0.5789),
    ("", 0.0),
    (None, 0.0),
]


def _lexicon(spark):
    return spark.createDataFrame(LEXICON, "token string, valence double, role string")


@pytest.mark.parametrize("by_join", [False, True])
def test_hand_computed_cases(spark, by_join):
    items = spark.createDataFrame([(str(i), t) for i, (t, _) in enumerate(CASES)], "id string, text string")
    lex = _lexicon(spark)
    if by_join:
        scored = L.score_texts_by_join(items, ["id"], "text", lex)
    else:
        scored = L.score_with_maps(items, ["id"], "text", L.load_lexicon(lex))
    got = {r["id"]: r for r in scored.collect()}
    for i, (_, compound) in enumerate(CASES):
        assert got[str(i)]["compound"] == pytest.approx(compound, abs=1e-12)
    looks_good = got["1"]
    assert (looks_good["pos"], looks_good["neg"], looks_good["neu"]) == (0.75, 0.0, 0.25)
    for i in ("6", "7"):
        assert tuple(got[i][c] for c in ("pos", "neg", "neu", "compound")) == (0.0, 0.0, 0.0, 0.0)


def _round(x: float, places: int) -> float:
    return float(Decimal(x).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def _sign_away(v, a):
    return v - a if v < 0 else v + a


def python_score(text, valences, roles):
    """The scoring rules written out directly, one token at a time."""
    text = text or ""
    toks = [p.strip(string.punctuation) for p in text.split()]
    toks = [t for t in toks if len(t) >= 2]
    if not toks:
        return (0.0, 0.0, 0.0, 0.0)
    vals = [valences.get(t.lower()) for t in toks]
    rls = [roles.get(t.lower()) for t in toks]
    caps = [t == t.upper() and t != t.lower() for t in toks]
    mixed = any(caps) and not all(caps)
    out = []
    for i in range(len(toks)):
        v = vals[i] if vals[i] is not None else 0.0
        if v != 0 and mixed and caps[i]:
            v = _sign_away(v, L.CAPS_BOOST)
        for d, f in enumerate(L.DISTANCE_FACTORS, start=1):
            j = i - d
            if j < 0 or v == 0 or vals[j] is not None:
                continue
            if rls[j] == "booster":
                v = _sign_away(v, L.BOOST * f)
            elif rls[j] == "dampener":
                v = _sign_away(v, -L.BOOST * f)
            elif rls[j] == "negator":
                v = v * L.NEGATION
        out.append(v)
    lowered = [t.lower() for t in toks]
    if "but" in lowered:
        b = lowered.index("but")
        out = [v * (L.BUT_BEFORE if i < b else L.BUT_AFTER if i > b else 1.0) for i, v in enumerate(out)]
    excl, quest = text.count("!"), text.count("?")
    e = min(excl, L.EXCLAMATION_MAX) * L.EXCLAMATION_STEP
    e += quest * L.QUESTION_STEP if 2 <= quest <= 3 else (L.QUESTION_MAX if quest > 3 else 0.0)
    x = p = q = u = 0.0
    for v in out:
        x += v
        p += v + 1 if v > 0 else 0.0
        q += -v + 1 if v < 0 else 0.0
        u += 1.0 if v == 0 else 0.0
    b = x + e if x > 0 else (x - e if x < 0 else 0.0)
    compound = _round(b / (b * b + L.ALPHA) ** 0.5, 4)
    pf = p + e if p > q else p
    qf = q + e if q > p else q
    mass = pf + qf + u
    return (_round(pf / mass, 3), _round(qf / mass, 3), _round(u / mass, 3), compound)


def test_agrees_with_python_on_every_stored_text(spark, odd_dir):
    texts = scoring_jobs.item_text(spark, odd_dir)
    lexicon = read_table(spark, odd_dir, "lexicon")
    maps = L.load_lexicon(lexicon)
    scored = L.score_items(texts, ["item_kind", "item_id"], "text", lexicon)
    rows = scored.join(texts, ["item_kind", "item_id"]).collect()
    assert rows
    mismatches = []
    for r in rows:
        expected = python_score(r["text"], maps.valences, maps.roles)
        got = (r["pos"], r["neg"], r["neu"], r["compound"])
        if any(abs(a - b) > 1e-9 for a, b in zip(got, expected)):
            mismatches.append((r["item_id"], got, expected))
    assert not mismatches, mismatches[:5]


def test_compound_in_range_and_shares_sum_to_one(spark, odd_dir):
    scored = scoring_jobs.lexicon_sentiment(spark, odd_dir)
    bad = scored.where(
        (F.abs("compound") > 1)
        | ((F.col("pos") + F.col("neg") + F.col("neu") != 0) & (F.abs(F.col("pos") + F.col("neg") + F.col("neu") - 1) > 0.0021))
    )
    assert bad.count() == 0
