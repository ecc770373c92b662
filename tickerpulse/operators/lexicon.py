"""Lexicon sentiment scoring as Spark expressions.

The rules follow the rule-based approach of Hutto and Gilbert (ICWSM 2014):

1. Tokens are white-space pieces with ASCII punctuation stripped from both
   ends, kept when at least two characters long.  A token's valence ``v`` is
   the lexicon valence of its lower-cased form, else 0.
2. For ``v != 0``: an all-capitals token in text that also has a token that
   is not all capitals gains ``CAPS_BOOST`` in magnitude.  Then, for the
   preceding tokens at distance 1, 2, 3 that have no valence, in that order,
   a booster adds and a dampener removes ``BOOST * f`` of magnitude
   (``f`` = 1, 0.95, 0.9), and a negator multiplies ``v`` by ``NEGATION``.
3. Valences before the first 'but' (any case) are halved, those after it
   multiplied by 1.5.
4. Emphasis ``e`` is 0.292 per '!' (at most four), plus 0.18 per '?' for two
   or three of them, or 0.96 for more.  ``x = sum(v)`` gains ``e`` in
   magnitude when non-zero; ``compound = x / sqrt(x^2 + 15)`` to 4 places.
5. Positive mass ``P = sum(v + 1)`` over ``v > 0``, negative mass
   ``N = sum(|v| + 1)`` over ``v < 0``, neutral mass ``U`` = count of
   ``v = 0``; the strictly larger of ``P`` and ``N`` also takes ``e``.
   ``pos``, ``neg``, ``neu`` are shares of ``P + N + U`` to 3 places.
   Text without tokens scores four zeros.

Scoring is a chain of per-row projections over arrays (no shuffle and no
Python): the lexicon becomes a literal map when it is small enough, which
its size check decides; a larger lexicon is joined instead
(:func:`score_texts_by_join`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.text import PUNCTUATION_CLASS, WHITESPACE_CLASS

# Rule constants (usual defaults of the published method).
CAPS_BOOST = 0.733
BOOST = 0.293
NEGATION = -0.74
DISTANCE_FACTORS = (1.0, 0.95, 0.9)
BUT_BEFORE = 0.5
BUT_AFTER = 1.5
EXCLAMATION_STEP = 0.292
EXCLAMATION_MAX = 4
QUESTION_STEP = 0.18
QUESTION_MAX = 0.96
ALPHA = 15.0

#: Largest lexicon inlined into the plan as a literal map.
MAX_INLINE_LEXICON = 20_000

_STRIP = f"^{PUNCTUATION_CLASS}+|{PUNCTUATION_CLASS}+$"


def tokens(text: Column) -> Column:
    """White-space pieces, punctuation-stripped, at least two characters."""
    pieces = F.split(F.coalesce(text, F.lit("")), f"{WHITESPACE_CLASS}+", -1)
    stripped = F.transform(pieces, lambda p: F.regexp_replace(p, _STRIP, ""))
    return F.filter(stripped, lambda t: F.char_length(t) >= 2)


def _sign_away(v: Column, amount: Column | float) -> Column:
    """``v`` with ``amount`` added to its magnitude."""
    return F.when(v < 0, v - amount).otherwise(v + amount)


def _is_caps(t: Column) -> Column:
    return (t == F.upper(t)) & (t != F.lower(t))


def _shifted(values: Column, d: int, n: Column, value_type: str) -> Column:
    """``values`` moved ``d`` places right: element ``i`` is ``values[i-d]``
    (NULL for the first ``d``)."""
    padding = F.array_repeat(F.lit(None).cast(value_type), d)
    return F.slice(F.concat(padding, values), 1, n)


def _bind(step, d: int, f: float):
    """A one-argument lambda for ``transform`` applying ``step`` at distance
    ``d`` with factor ``f``."""
    return lambda e: step(e, d, f)


def _first_valence(e: Column, caps_boost: bool) -> Column:
    v = F.coalesce(e["val"], F.lit(0.0))
    if caps_boost:
        v = F.when((v != 0) & e["cap"], _sign_away(v, CAPS_BOOST)).otherwise(v)
    return e.withField("v", v)


def _preceded(e: Column, d: int, f: float) -> Column:
    v, role = e["v"], e[f"r{d}"]
    changed = (
        F.when(role == "booster", _sign_away(v, BOOST * f))
        .when(role == "dampener", _sign_away(v, -BOOST * f))
        .when(role == "negator", v * NEGATION)
        .otherwise(v)
    )
    return e.withField("v", F.when((v != 0) & e[f"n{d}"].isNull(), changed).otherwise(v))


def _emphasis(text: Column) -> Column:
    n_excl = F.char_length(text) - F.char_length(F.replace(text, F.lit("!"), F.lit("")))
    n_quest = F.char_length(text) - F.char_length(F.replace(text, F.lit("?"), F.lit("")))
    return F.least(n_excl, F.lit(EXCLAMATION_MAX)) * EXCLAMATION_STEP + (
        F.when((n_quest >= 2) & (n_quest <= 3), n_quest * QUESTION_STEP)
        .when(n_quest > 3, F.lit(QUESTION_MAX))
        .otherwise(F.lit(0.0))
    )


def score_token_arrays(df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` plus ``pos, neg, neu, compound`` from the columns ``_text``
    (string), ``_toks`` (tokens), ``_vals`` (valence or NULL per token) and
    ``_roles`` (role or NULL per token).

    The rules run as a chain of projections in which every intermediate
    array is a column that later steps read by name, and every lambda reads
    only its own element (predecessors are zipped in as shifted arrays; the
    per-text decisions are taken once per row).  Spark evaluates lambdas
    without sharing common sub-expressions, so this keeps the cost linear
    in the text length and each array computed once.
    """
    k = [F.col(c) for c in keep]
    n = F.col("_n")
    staged = df.select(
        *k,
        "_text",
        "_vals",
        "_roles",
        F.size("_toks").alias("_n"),
        F.transform("_toks", _is_caps).alias("_caps"),
        F.array_position(F.transform("_toks", F.lower), "but").alias("_but"),
    ).select(
        *k,
        "_text",
        "_n",
        "_but",
        (F.exists("_caps", lambda c: c) & F.exists("_caps", lambda c: ~c)).alias("_mixed_caps"),
        F.arrays_zip(
            F.col("_vals").alias("val"),
            F.col("_caps").alias("cap"),
            *[_shifted(F.col("_roles"), d, n, "string").alias(f"r{d}") for d in (1, 2, 3)],
            *[_shifted(F.col("_vals"), d, n, "double").alias(f"n{d}") for d in (1, 2, 3)],
        ).alias("_zipped"),
    )
    # One pass per rule, each reading the value the previous pass left.
    steps = F.when(F.col("_mixed_caps"), F.transform("_zipped", lambda e: _first_valence(e, True))).otherwise(
        F.transform("_zipped", lambda e: _first_valence(e, False))
    )
    for d, f in enumerate(DISTANCE_FACTORS, start=1):
        steps = F.transform(steps, _bind(_preceded, d, f))
    but = F.col("_but")
    multipliers = F.when(
        but > 0,
        F.concat(
            F.array_repeat(F.lit(BUT_BEFORE), (but - 1).cast("int")),
            F.array(F.lit(1.0)),
            F.array_repeat(F.lit(BUT_AFTER), (n - but).cast("int")),
        ),
    ).otherwise(F.array_repeat(F.lit(1.0), n))
    zero = F.lit(0.0)
    scaled = F.zip_with(F.transform(steps, lambda e: e["v"]), multipliers, lambda x, m: x * m)
    sums = F.aggregate(
        scaled,
        F.struct(zero.alias("x"), zero.alias("p"), zero.alias("q"), zero.alias("u")),
        lambda acc, x: F.struct(
            (acc["x"] + x).alias("x"),
            (acc["p"] + F.when(x > 0, x + 1).otherwise(zero)).alias("p"),
            (acc["q"] + F.when(x < 0, -x + 1).otherwise(zero)).alias("q"),
            (acc["u"] + F.when(x == 0, F.lit(1.0)).otherwise(zero)).alias("u"),
        ),
    )
    totals = staged.select(
        *k,
        "_n",
        _emphasis(F.col("_text")).alias("_e"),
        sums.alias("_sums"),
    ).select(
        *k,
        "_n",
        "_e",
        F.col("_sums.x").alias("_x"),
        F.col("_sums.p").alias("_p"),
        F.col("_sums.q").alias("_q"),
        F.col("_sums.u").alias("_u"),
    )
    e, x, p, q, u = (F.col(c) for c in ("_e", "_x", "_p", "_q", "_u"))
    finals = totals.select(
        *k,
        "_n",
        "_u",
        F.when(x > 0, x + e).when(x < 0, x - e).otherwise(zero).alias("_boosted"),
        F.when(p > q, p + e).otherwise(p).alias("_pf"),
        F.when(q > p, q + e).otherwise(q).alias("_qf"),
    )
    b, pf, qf = F.col("_boosted"), F.col("_pf"), F.col("_qf")
    mass = pf + qf + u
    empty = n == 0
    return _fenced(finals.select(
        *k,
        F.when(empty, zero).otherwise(F.round(pf / mass, 3)).alias("pos"),
        F.when(empty, zero).otherwise(F.round(qf / mass, 3)).alias("neg"),
        F.when(empty, zero).otherwise(F.round(u / mass, 3)).alias("neu"),
        F.when(empty, zero).otherwise(F.round(b / F.sqrt(b * b + F.lit(ALPHA)), 4)).alias("compound"),
    ))


def _fenced(df: DataFrame) -> DataFrame:
    """``df`` behind a one-row generator.

    Filters and projections on the scores are otherwise pushed below the
    scoring projections with the score expressions inlined into them, which
    re-runs the whole scoring once per reference; a generator's outputs
    cannot be inlined, so later steps read each score as computed once."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


class LexiconMaps:
    """The lexicon as two literal maps: valence by token and role by token."""

    def __init__(self, valences: dict[str, float], roles: dict[str, str]):
        self.valences = valences
        self.roles = roles

    @staticmethod
    def _literal(d: dict, value_type: str) -> Column:
        if not d:
            return F.map_from_arrays(F.array().cast("array<string>"), F.array().cast(f"array<{value_type}>"))
        keys = F.array(*[F.lit(k) for k in d])
        values = F.array(*[F.lit(v).cast(value_type) for v in d.values()])
        return F.map_from_arrays(keys, values)

    def valence_map(self) -> Column:
        return self._literal(self.valences, "double")

    def role_map(self) -> Column:
        return self._literal(self.roles, "string")


def load_lexicon(lexicon: DataFrame, max_entries: int = MAX_INLINE_LEXICON) -> LexiconMaps | None:
    """Bring a lexicon of at most ``max_entries`` rows to the driver as maps.

    Returns None when the lexicon is larger; callers then join it instead.
    """
    rows = lexicon.select("token", "valence", "role").limit(max_entries + 1).collect()
    if len(rows) > max_entries:
        return None
    valences: dict[str, float] = {}
    roles: dict[str, str] = {}
    for r in rows:
        if r["token"] is None:
            continue
        if r["role"] == "valence":
            if r["valence"] is not None:
                valences[r["token"]] = float(r["valence"])
        elif r["role"] is not None:
            roles[r["token"]] = r["role"]
    return LexiconMaps(valences, roles)


def score_with_maps(items: DataFrame, key_cols: list[str], text_col: str, maps: LexiconMaps) -> DataFrame:
    """Score with an inlined lexicon: no shuffle, one pass over the items."""
    vmap, rmap = maps.valence_map(), maps.role_map()
    tokenized = items.select(
        *key_cols, F.coalesce(F.col(text_col), F.lit("")).alias("_text")
    ).select(*key_cols, "_text", tokens(F.col("_text")).alias("_toks"))
    looked_up = tokenized.select(
        *key_cols,
        "_text",
        "_toks",
        F.transform("_toks", lambda t: F.try_element_at(vmap, F.lower(t))).alias("_vals"),
        F.transform("_toks", lambda t: F.try_element_at(rmap, F.lower(t))).alias("_roles"),
    )
    return score_token_arrays(looked_up, key_cols)


def score_texts_by_join(items: DataFrame, key_cols: list[str], text_col: str, lexicon: DataFrame) -> DataFrame:
    """Score with a lexicon too large to inline by joining it to exploded
    tokens.

    Tokens are exploded with their position, matched to the lexicon on the
    lower-cased token, and re-assembled per item in position order; the
    rules then run as with an inlined lexicon.  Items without tokens keep
    their row.
    """
    lex = lexicon.select(
        F.col("token").alias("_lower"),
        F.when(F.col("role") == "valence", F.col("valence")).alias("_val"),
        F.when(F.col("role") != "valence", F.col("role")).alias("_role"),
    ).dropDuplicates(["_lower"])
    base = items.select(*key_cols, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    exploded = base.select(*key_cols, F.posexplode(tokens(F.col("_text"))).alias("_pos", "_tok"))
    matched = exploded.join(lex, F.lower(exploded["_tok"]) == lex["_lower"], "left")
    grouped = matched.groupBy(*key_cols).agg(
        F.array_sort(F.collect_list(F.struct("_pos", "_tok", "_val", "_role"))).alias("_t")
    )
    arrays = base.join(grouped, key_cols, "left").select(
        *key_cols,
        "_text",
        F.coalesce(F.col("_t._tok"), F.array().cast("array<string>")).alias("_toks"),
        F.coalesce(F.col("_t._val"), F.array().cast("array<double>")).alias("_vals"),
        F.coalesce(F.col("_t._role"), F.array().cast("array<string>")).alias("_roles"),
    )
    return score_token_arrays(arrays, key_cols)


def score_items(items: DataFrame, key_cols: list[str], text_col: str, lexicon: DataFrame) -> DataFrame:
    """``key_cols`` plus ``pos, neg, neu, compound`` for every item row.

    A lexicon of at most ``MAX_INLINE_LEXICON`` entries is inlined into the
    plan as two literal maps (its size is checked before anything is
    brought to the driver); a larger one is joined to the tokens."""
    maps = load_lexicon(lexicon)
    if maps is not None:
        return score_with_maps(items, key_cols, text_col, maps)
    return score_texts_by_join(items, key_cols, text_col, lexicon)


def unknown_words(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``word, items, mean_signed, lean``: lower-cased tokens of ``text`` that
    the lexicon lacks, with the mean ``finbert_signed`` of the texts that have
    them.  ``lean`` is that mean less the mean of all texts.

    Each text sends a word once; counts and sums are combined map-side, so a
    very common word is no hot key."""
    overall = texts.agg(F.avg("finbert_signed")).first()[0]
    words = texts.select(F.explode(F.array_distinct(F.transform(tokens(F.col("text")), F.lower))).alias("word"), "finbert_signed")
    counted = words.groupBy("word").agg(F.count("*").alias("items"), F.avg("finbert_signed").alias("mean"))
    return counted.join(lexicon.select(F.col("token").alias("word")), "word", "left_anti").select(
        "word", "items", F.round("mean", 10).alias("mean_signed"), F.round(F.col("mean") - F.lit(overall), 10).alias("lean")
    )
