"""Line-first cleaning of web text.

Every line is judged on its own: by its punctuation, by whether it reads like
navigation, and by boilerplate phrases. Failing lines are removed, and a document
that loses too much of its text this way is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from .arrow import text_udf
from .words import WHITE_SPACE, covered, hash_texts, window_hashes

SYMBOLS = b"#*$%&|<>"
_OTHERS = bytes(b for b in range(256) if b not in SYMBOLS)
_SPACES_AND_CONTINUATIONS = WHITE_SPACE + bytes(range(0x80, 0xC0))
#: Words of the windows that show repetition inside a text.
WINDOW = 8

#: Phrases of lines that belong to the site, not to the text, in English, German,
#: French and Spanish.
BOILERPLATE = re.compile(
    "|".join([
        "all rights reserved|licen[sc]ed under|terms of (?:use|service)|privacy policy|cookie policy|we use cookies",
        "accept (?:all )?cookies|sign up for|subscribe to|click here|enable javascript|share (?:this|on) |powered by",
        "alle rechte vorbehalten|nutzungsbedingungen|datenschutzerklärung|verwende[nt] cookies|cookies akzeptieren|newsletter abonnieren|hier klicken",
        "tous droits réservés|conditions d.utilisation|politique de confidentialité|utilis(?:e|ons) des cookies|accepter les cookies|cliquez ici|abonnez-vous",
        "todos los derechos reservados|términos de uso|política de (?:privacidad|cookies)|(?:usa|utiliza)(?:mos)? cookies|aceptar (?:las )?cookies|haga clic|suscríbase",
    ]).encode(),
    re.IGNORECASE,
)
#: Words up to which a line with such a phrase or a copyright sign is no running text.
NOTICE_WORDS = 40
#: What stands between the items of menus and breadcrumbs.
SEPARATOR = re.compile(r"\s(?:[|>]|·|•)\s|\s?(?:»|›)\s?".encode())
#: Words up to which the items of a menu are short, and a line is a label.
LABEL_WORDS = 3
#: Marks that end sentences or lead on to the next line, in several scripts.
SENTENCE_ENDS = tuple(mark.encode() for mark in ".!?:;,…。！？：；，।؟۔।")
CLOSING = "\"')]*_ ”’»“」』）".encode()
SHOUTING = re.compile(rb"!!|\?\?")


def line_fails(line: bytes) -> bool:
    """Whether a line with words is not running text:

    * over a tenth of it is symbols, or it repeats a sentence mark for every five
      words or more;
    * half of its words or more are links;
    * it is a menu: short items between two or more separators;
    * it is a label: up to three words without a digit, sign or sentence end;
    * it is a notice of up to 40 words with a boilerplate phrase or a copyright sign.

    Only the phrases depend on the language.
    """
    words = line.split()
    if 10 * len(line.translate(None, _OTHERS)) > len(line) or 5 * len(SHOUTING.findall(line)) > len(words):
        return True
    if (b"://" in line or b"www." in line) and 2 * sum(b"://" in word or word.startswith(b"www.") for word in words) >= len(words):
        return True
    if len(words) <= LABEL_WORDS and _is_label(b" ".join(words)):
        return True
    if b"\xc2\xab" not in line:  # an opening quotation mark, whose counterpart separates nothing
        separators = len(SEPARATOR.findall(line))
        if separators >= 2 and len(words) - separators <= LABEL_WORDS * (separators + 1):
            return True
    return len(words) <= NOTICE_WORDS and (b"\xc2\xa9" in line or BOILERPLATE.search(line) is not None)


def _is_label(line: bytes) -> bool:
    """Letters only, and few enough to be no sentence in a script without spaces."""
    text = line.decode("utf-8", "replace")
    return len(text) <= 40 and all(c.isalpha() or c in " -'’&" for c in text) and (text.isascii() or not any("\u3040" <= c <= "\u9fff" for c in text) or len(text) <= 6)


FIELDS = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(), "base_failed": pa.bool_(), "kept": pa.bool_(), "cleaned": pa.string(),
}


def measured(texts: Iterable[bytes | None], least_words: int, most_repeated: int, most_lost: int) -> Iterator[tuple]:
    texts = [text or b"" for text in texts]
    for text, words in zip(texts, hash_texts(texts), strict=True):
        lines = text.split(b"\n")
        worded = [line for line in lines if line.strip()]
        failed = {line for line in set(worded) if line_fails(line)}
        cleaned = b"\n".join(line for line in lines if line not in failed)
        chars = len(text.translate(None, _SPACES_AND_CONTINUATIONS))
        left = len(cleaned.translate(None, _SPACES_AND_CONTINUATIONS))
        windows = window_hashes(words, WINDOW)
        _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
        repeated = int(covered(np.flatnonzero(counts[which] > 1), WINDOW, len(words)).sum()) if len(windows) else 0
        base_failed = len(words) < least_words or 100 * repeated > most_repeated * len(words)
        kept = not base_failed and 100 * (chars - left) <= most_lost * chars
        yield (
            len(words), chars, len(text.translate(None, _OTHERS)), len(worded) - len(set(worded)), repeated, base_failed, kept,
            cleaned.decode("utf-8", "replace"),
        )


def clean_lines(text: Column, least_words: int = 20, most_repeated: int = 30, most_lost: int = 50) -> Column:
    """Measures, verdict and cleaned text of each document, as a struct.

    * ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
      ``n_dup_lines`` (lines with a word that equal an earlier line) and
      ``n_repeat_words`` (words in 8-word windows found twice or more);
    * ``base_failed``: fewer than ``least_words`` words, or more than
      ``most_repeated`` percent of them repeated;
    * ``kept``: false if ``base_failed``, or if the failing lines hold more than
      ``most_lost`` percent of the characters in words;
    * ``cleaned``: the text without its failing lines.

    A null text counts as empty, so it has no words and fails.
    """
    work: Callable = lambda: lambda texts: measured(texts, least_words, most_repeated, most_lost)
    return text_udf(FIELDS, work)(text)
