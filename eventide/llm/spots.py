"""Document fingerprints from the words that follow common words (SpotSigs).

Running text is full of common words such as "the" or "und"; lists, menus and tables
are not. Each common word marks a spot, and the chain of the next content words is its
signature. A document's fingerprint is the set of its signatures: an edit changes only
the spots around it. Where no common word stands among several words, every word marks
a spot, so that other languages and lists have fingerprints too.

All of it is DataFrame expressions: nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Common words of English, German, French and Spanish, the same for every corpus so that fingerprints stay comparable.
COMMON_WORDS = """
a about all an and are as at be been but by can did do does for from had has have he her his i if in into is it its
may more no not of on one or our out she so some than that the their there they this to was we were what when which
who will with would you your
aber als am auch auf aus bei bis das dass dem den der des die durch ein eine einem einen einer es für hat ich ihr im
ist kann mit nach nicht noch nur oder sein sich sie sind über um und uns unter vom von vor war wenn werden wie wir
wird zu zum zur
au aux avec ce ces cette comme dans de du elle en est et être il ils je la le les leur mais même ne nous ont ou où par
pas plus pour qu que qui sa se ses son sont sur un une vous
al con como del desde ella ellos entre era esta este fue ha han hay las lo los me mi muy más o para pero por porque
sin sobre son su sus también tiene todo una unos y ya
""".split()
# Content words in a chain.
CHAIN = 3
# Without a common word among this many content words, each of them marks a spot.
PLAIN = 8
# Texts of fewer characters have too few words to compare; their characters stand for words.
SHORT = 200


def _signatures(parts: str, content: str) -> str:
    """The spots' signatures, from an array of words and the places of the content words in it."""
    chain = ", ".join(f"get({parts}, get({content}, k + {n}))" for n in range(1, CHAIN))
    return f"""array_sort(array_distinct(array_compact(transform({content}, (p, k) ->
        CASE WHEN p > coalesce(get({content}, k - 1), -1) + 1 THEN shiftrightunsigned(xxhash64(get({parts}, p - 1), get({parts}, p), {chain}), 32)
             WHEN p = k OR p - get({content}, k - {PLAIN}) = {PLAIN} THEN shiftrightunsigned(xxhash64(get({parts}, p), {chain}), 32)
        END))))"""


def add_signatures(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the sorted set of a text's spot signatures, each a number of 32 bits, as the array ``name``.

    Case and ASCII punctuation don't count. Texts of fewer than ``SHORT`` characters, and those mostly
    in scripts that take three bytes a character and set no spaces, are cut into characters instead
    of words. Null, empty and wordless texts have no signatures. Equal texts have equal signatures.
    """
    body = F.lower(F.coalesce(F.col(f"`{text}`"), F.lit("")))
    characters = (F.char_length(body) < SHORT) | (F.octet_length(body) > 2 * F.char_length(body))
    parts, content = f"_parts_{name}", f"_content_{name}"
    words = ", ".join(f"'{w}'" for w in COMMON_WORDS)
    return (docs.withColumn(parts, F.array_remove(F.when(characters, F.split(body, "")).otherwise(F.split(body, r"[\s\p{Punct}]+")), ""))
            .withColumn(content, F.expr(f"array_compact(transform({parts}, (w, i) -> IF(w IN ({words}), NULL, i)))"))
            .withColumn(name, F.expr(_signatures(parts, content))).drop(parts, content))


def add_likeness(pairs: DataFrame, one: str, other: str, name: str, least: float = 0.05) -> DataFrame:
    """Add the Jaccard similarity of two sets of signatures, 0 where it is under ``least``.

    Sets are parted by length so that those of the same or neighbouring parts alone can be alike
    enough; only these are compared, and of them only pairs whose lengths allow it. Two empty
    sets are alike.
    """
    sizes = [F.size(one), F.size(other)]
    part = [F.floor(F.log(1 / least, F.greatest(size, F.lit(1)))) for size in sizes]
    near = (F.abs(part[0] - part[1]) <= 1) & (F.least(*sizes) >= least * F.greatest(*sizes)) & (F.greatest(*sizes) > 0)
    shared = f"_shared_{name}"
    likeness = F.col(shared) / (sizes[0] + sizes[1] - F.col(shared))
    pairs = pairs.withColumn(shared, F.when(near, F.size(F.array_intersect(one, other))))
    return pairs.withColumn(name, F.when(F.greatest(*sizes) == 0, F.lit(1.0)).when(likeness >= least, likeness).otherwise(F.lit(0.0))).drop(shared)


def fingerprint_text(signatures: str) -> str:
    """SQL of a set of signatures as text: eight hexadecimal digits for each."""
    return f"array_join(transform({signatures}, s -> lpad(hex(s), 8, '0')), '')"
