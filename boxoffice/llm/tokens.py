"""Token counts of whole texts under a published tokenizer.

The tokenizer never joins characters across white space, so a text has as many tokens as its
words have together. Words repeat: the lengths of the most frequent ones are broadcast as a hash
table, and every Python worker remembers the others that it has encoded. No word of the corpus
is shuffled for its length.
"""

from __future__ import annotations

from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Words whose lengths are broadcast, and texts whose words are counted to choose them. Both
# decide how fast texts are counted, not the counts.
FREQUENT_WORDS = 1 << 16
SAMPLED_TEXTS = 4000
# Other words that a worker remembers at a time, and the longest such word in bytes.
REMEMBERED_WORDS = 1 << 18
LONGEST_REMEMBERED = 100


class WordLengths(dict):
    """Number of tokens of a word, given as UTF-8 bytes without white space.

    The items are the frequent words. A broadcast copy lives as long as its Python worker, and so
    do the lengths of the other words that it was asked for.
    """

    def __init__(self, tokenizer: str, frequent: list[bytes] = ()):
        super().__init__()
        self.tokenizer = tokenizer
        self._start()
        self.update((word, self._encode(word)) for word in frequent)

    def _start(self) -> None:
        self._library = Tokenizer.from_str(self.tokenizer)
        self._library.no_truncation()
        self._library.no_padding()
        self._remembered: dict[bytes, int] = {}

    def __reduce__(self):
        return _restore, (self.tokenizer, dict(self))

    def _encode(self, word: bytes) -> int:
        return len(self._library.encode(word.decode("utf-8", "replace"), add_special_tokens=False))

    def __missing__(self, word: bytes) -> int:
        length = self._remembered.get(word)
        if length is None:
            length = self._encode(word)
            if len(word) <= LONGEST_REMEMBERED:
                if len(self._remembered) >= REMEMBERED_WORDS:
                    self._remembered.clear()
                self._remembered[word] = length
        return length

    def count(self, text: bytes | None) -> int:
        """Number of tokens of a text; a missing one has none."""
        return sum(map(self.__getitem__, text.split())) if text else 0


def _restore(tokenizer: str, frequent: dict[bytes, int]) -> WordLengths:
    lengths = WordLengths(tokenizer)
    lengths.update(frequent)
    return lengths


def frequent_words(docs: DataFrame, text: str = "text") -> list[bytes]:
    """The most frequent words of a bounded sample of the texts."""
    share = min(1.0, SAMPLED_TEXTS / max(docs.count(), 1))
    words = docs.select(text).sample(share, seed=1).select(
        F.explode(F.split(text, r"[ \t\n\x0B\f\r]+")).alias("word"))
    top = words.filter((F.length("word") > 0) & (F.length("word") <= LONGEST_REMEMBERED)).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS)
    return [row.word.encode() for row in top.select("word").toLocalIterator()]


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``n_bytes``, the text's length in UTF-8, and ``n_tokens``, its length in tokens.

    ``tokenizer_file`` is a ``tokenizers`` JSON file that only the driver needs to reach. Its
    pre-tokenizer must split at white space and drop it. Tokens are those of the whole text without
    begin, end or padding tokens; a special token's own string inside a text counts as that one token. Null and
    empty texts have no bytes and no tokens. Every row, repeated or not, keeps its columns;
    existing columns of the two names are replaced.
    """
    lengths = WordLengths(Path(tokenizer_file).read_text(encoding="utf-8"), frequent_words(docs, text))
    table = docs.sparkSession.sparkContext.broadcast(lengths)

    @F.pandas_udf("long")
    def n_tokens(texts: pd.Series) -> pd.Series:
        return pd.Series([table.value.count(x) for x in texts], dtype="int64")

    utf8 = F.col(text).cast("binary")
    return docs.withColumns({"n_bytes": F.coalesce(F.length(utf8), F.lit(0)).cast("long"), "n_tokens": n_tokens(utf8)})
