"""Language identification by cross-parsing entropy.

For each language, a suffix automaton holds every substring of some labelled
text. A document is parsed from left to right into the longest phrases that
the automaton knows; the language that needs the fewest phrases per letter wins.

Fitting uses a bounded sample: ``SAMPLE_TEXTS`` texts a language, and of each a
stretch of ``SAMPLE_CHARS`` characters from a place that a hash picks, so that a
banner at the top of all documents is not what is learned. Prediction reads whole
texts. Long ones are parsed in pieces side by side; then each border is crossed with
the phrase that was open there, until both parses agree.

Odd input: a text that is null, empty or without a letter is ``und`` with score
0, and so is every text if nothing was learned. Equal phrase counts go to the
first language in code-point order. Letters no language knows cost a phrase
each. An empty table gives an empty result.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.llm.text import table
from textbayes.llm.wordcodes import pieces

UNKNOWN = "und"
SAMPLE_TEXTS = 128
SAMPLE_CHARS = 300
PIECE = 512
# How far before the last row a packed automaton still looks for a place.
NEAR = 64

SPACE, OTHER, FIRST = 0, 1, 2
ROOT = 1


@functools.cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: its lower-case form, and whether it is a letter."""
    lower, letter = np.arange(0x110000, dtype=np.uint32), np.zeros(0x110000, dtype=bool)
    # No letters are assigned beyond plane 3.
    for point in range(0x40000):
        char = chr(point)
        if char.isalpha():
            letter[point] = True
            small = char.lower()
            lower[point] = ord(small) if len(small) == 1 else point
    return lower, letter


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


@dataclass
class Automaton:
    """Transitions of a suffix automaton, the rows of all states packed into one.

    The arc of ``state`` for ``symbol`` stands at ``base[state] + symbol`` if that
    place is owned by the state. State 0 has no arcs, and an arc to it means none.
    """

    base: np.ndarray
    owner: np.ndarray
    to: np.ndarray
    root: np.ndarray

    def step(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        at = self.base.take(state)
        at += symbol
        return self.to.take(at) * (self.owner.take(at) == state)


def _packed(moves: list[dict[int, int]], width: int) -> Automaton:
    """Rows with several arcs take the first place where they fit; the others fill the gaps."""
    arcs = sum(map(len, moves))
    base = np.zeros(len(moves), dtype=np.int64)
    used, begin = bytearray(2 * arcs + 2 * width), width
    wide = sorted((state for state, row in enumerate(moves) if len(row) > 1), key=lambda state: -len(moves[state]))
    for state in wide:
        first, *others = sorted(moves[state])
        place = used.index(0, begin)
        while any([used[place - first + s] for s in others]):
            place = used.index(0, place + 1)
            if place + width >= len(used) // 2:
                used.extend(bytes(len(used)))
        # Where hardly anything fits any more, later rows need not look.
        begin = max(begin, place - NEAR)
        base[state] = place - first
        for s in moves[state]:
            used[place - first + s] = 1
    single = np.array([state for state, row in enumerate(moves) if len(row) == 1], dtype=np.int64)
    symbols = np.array([next(iter(moves[state])) for state in single.tolist()], dtype=np.int64)
    used.extend(bytes(len(single)))
    free = np.flatnonzero(np.frombuffer(used, np.uint8)[width:] == 0)[: len(single)] + width
    base[single] = free - symbols
    owner = np.full(int(base.max()) + width, -1, dtype=np.int64)
    to, root = np.zeros(len(owner), dtype=np.int64), np.zeros(width, dtype=np.int64)
    for state, row in enumerate(moves):
        for symbol, target in row.items():
            owner[base[state] + symbol], to[base[state] + symbol] = state, target
    for symbol, target in moves[ROOT].items():
        root[symbol] = target
    return Automaton(base, owner, to, root)


def suffix_automaton(symbols: list[int], width: int) -> Automaton:
    """The automaton of all substrings of ``symbols``, which are below ``width``; state 1 is the root."""
    moves, link, length, last = [{}, {}], [0, 0], [0, 0], ROOT
    for symbol in symbols:
        new = len(moves)
        moves.append({})
        link.append(ROOT)
        length.append(length[last] + 1)
        p = last
        while p and symbol not in moves[p]:
            moves[p][symbol] = new
            p = link[p]
        if p:
            q = moves[p][symbol]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(moves)
                moves.append(dict(moves[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p and moves[p].get(symbol) == q:
                    moves[p][symbol] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return _packed(moves, width)


@dataclass
class Languages:
    """Names, the symbol of every known letter, and one automaton for each name."""

    names: list[str]
    alphabet: dict[int, int]
    automata: list[Automaton]


def learn(samples: dict[str, list[str]]) -> Languages:
    """Automata of sample texts, language by language. Every letter in them is known."""
    lower, letter = _characters()
    names = sorted(samples)
    points = np.unique(lower[_points("\n".join(text for name in names for text in samples[name]))])
    known = points[letter[points]].tolist()
    languages = Languages(names, {point: FIRST + i for i, point in enumerate(known)}, [])
    for name in names:
        symbols, _, _ = _encode(["\n".join(samples[name])], _symbol_table(languages))
        languages.automata.append(suffix_automaton(symbols.tolist(), FIRST + len(known)))
    return languages


def _symbol_table(languages: Languages) -> np.ndarray:
    lower, letter = _characters()
    by_point = np.where(letter, OTHER, SPACE).astype(np.int32)
    for point, symbol in languages.alphabet.items():
        by_point[point] = symbol
    return by_point[lower]


def _encode(texts: list[str], table_: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts, runs of non-letters as one space; each text's length and letters."""
    points = _points("".join(t + "\n" for t in texts))
    symbols = table_[points]
    keep = np.ones(len(symbols), dtype=bool)
    keep[1:] = (symbols[1:] != SPACE) | (symbols[:-1] != SPACE)
    ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.concatenate([[0], np.cumsum(keep)[ends - 1]]))
    letters = np.diff(np.concatenate([[0], np.cumsum(symbols != SPACE)[ends - 1]]))
    return symbols[keep], counts, letters


def _join_pieces(
    automaton: Automaton, symbols: np.ndarray, opens: np.ndarray, begin: np.ndarray, last: np.ndarray, follows: np.ndarray
) -> None:
    """Correct ``opens`` where the phrase that is open at a piece's end goes on in the next.

    Most borders need a few symbols, some texts thousands, so they are walked one by one.
    """
    ends = np.append(begin[~follows], len(symbols))[np.cumsum(~follows)]
    borders = np.flatnonzero(follows)
    symbols, opens = symbols.data, opens.data
    base, owner, to, root = automaton.base.data, automaton.owner.data, automaton.to.data, automaton.root.data
    at = -1
    for first, end, state in zip(begin[borders].tolist(), ends[borders].tolist(), last[borders - 1].tolist()):
        if first <= at:
            continue
        for at in range(first, end):
            symbol = symbols[at]
            place = base[state] + symbol
            if owner[place] == state:
                state = to[place]
                opens[at] = False
            elif opens[at]:
                # Where a phrase opens in both parses, they are the same from there on.
                break
            else:
                state = root[symbol]
                opens[at] = True


def _parse(automaton: Automaton, symbols: np.ndarray, begin: np.ndarray, size: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """Whether a phrase opens at each symbol, when pieces are parsed into longest phrases.

    The pieces are ordered by text and place; ``follows`` says which continue the
    text of the one before. Phrases go on across their borders.
    """
    # One place more, where an empty last text begins.
    opens = np.zeros(len(symbols) + 1, dtype=bool)
    # Longest pieces first: at each step only those that still go on are looked at.
    order = np.argsort(-size, kind="stable")
    at = begin[order]
    going = np.searchsorted(-size[order], -np.arange(size.max()), side="left")
    # From state 0 every symbol opens a phrase.
    states = np.zeros(len(begin), dtype=np.int64)
    for step, n in enumerate(going.tolist()):
        here = at[:n] + step
        symbol = symbols.take(here)
        state = automaton.step(states[:n], symbol)
        missed = np.flatnonzero(state == 0)
        state[missed] = automaton.root[symbol[missed]]
        opens[here[missed]] = True
        states[:n] = state
    last = np.empty_like(states)
    last[order] = states
    _join_pieces(automaton, symbols, opens, begin, last, follows)
    return opens


def phrases(texts: list[str], languages: Languages, table_: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """[language, text] phrase counts, and the number of letters of each text."""
    symbols, counts, letters = _encode(texts, table_)
    per_text = -(-counts // PIECE)
    number = np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    starts = np.cumsum(counts) - counts
    begin = np.repeat(starts, per_text) + number * PIECE
    size = np.minimum(np.repeat(counts, per_text) - number * PIECE, PIECE)
    total = np.zeros((len(languages.names), len(texts)))
    for i, automaton in enumerate(languages.automata):
        total[i] = np.add.reduceat(_parse(automaton, symbols, begin, size, number > 0), starts, dtype=np.int64)
    return total, letters


def sample_texts(labelled: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> dict[str, list[str]]:
    """Up to ``texts`` pieces of text for each language of (doc_id, text, lang).

    Ids fall into ``texts`` buckets by hash and each bucket gives its smallest,
    so choosing reads no text and does not depend on the order of rows.
    """
    known = labelled.select(F.xxhash64("doc_id").alias("key"), "lang", "text").where("lang is not null and text is not null")
    chosen = known.groupBy("lang", F.pmod("key", F.lit(texts)).alias("bucket")).agg(F.min("key").alias("key")).select("lang", "key")
    places = F.greatest(F.length("text") - chars + 1, F.lit(1))
    stretch = F.substring("text", (F.pmod(F.xxhash64("key", "text"), places) + 1).cast("int"), F.lit(chars))
    # At most ``texts`` rows a language, so the chosen keys go to the texts.
    rows = known.join(F.broadcast(chosen), ["lang", "key"]).select("lang", "key", stretch.alias("text")).distinct()
    samples: dict[str, list[tuple[int, str]]] = {}
    for row in rows.collect():
        samples.setdefault(row["lang"], []).append((row["key"], row["text"]))
    return {lang: [text for _, text in sorted(found)[:texts]] for lang, found in samples.items()}


def predictor(spark: SparkSession, languages: Languages):
    """A column function: text -> struct(lang_pred, score, learned).

    ``learned`` is false for texts in which every language needs more phrases than
    there are letters, as in a script that none of them uses.
    """
    shared = spark.sparkContext.broadcast(languages)

    @F.pandas_udf("lang_pred string, score double, learned boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        table_ = _symbol_table(known)
        names, scores, learned = [], [], []
        values = [t or "" for t in texts]
        for first, last in pieces(values):
            if not known.names:
                names += [UNKNOWN] * (last - first)
                scores += [0.0] * (last - first)
                learned += [False] * (last - first)
                continue
            total, letters = phrases(values[first:last], known, table_)
            best = total.argmin(axis=0)
            ranked = np.sort(total, axis=0)
            lead = 1 - ranked[0] / np.maximum(ranked[1], 1) if len(ranked) > 1 else np.ones(last - first)
            names += [known.names[b] if n else UNKNOWN for b, n in zip(best, letters)]
            scores += np.where(letters > 0, lead, 0.0).tolist()
            learned += ((letters > 0) & (ranked[0] <= letters)).tolist()
        return pd.DataFrame({"lang_pred": names, "score": scores, "learned": learned})

    return predict


def identify(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, learned from ``labelled`` (doc_id, text, lang)."""
    predict = predictor(documents.sparkSession, learn(sample_texts(labelled)))
    kept = [documents[c] for c in documents.columns if c not in ("lang_pred", "score")]
    return documents.select(*kept, predict("text").alias("_found")).select(*kept, "_found.lang_pred", "_found.score")


def in_known_language(documents: DataFrame) -> DataFrame:
    """The documents whose text is in a language their ``lang`` column teaches, with all their columns."""
    predict = predictor(documents.sparkSession, learn(sample_texts(documents)))
    found = documents.select(F.struct("*").alias("_row"), predict("text").alias("_found"))
    return found.where("_found.learned").select("_row.*")


def held_out(doc_id: Column | str = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept from training: one of ``folds`` by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = identify(documents.select("doc_id", "text"), documents.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
