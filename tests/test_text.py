"""The cheap NFC gate in word search never lets through text that NFC would change.

Word search sends a message to the Python normalizer only when
``may_change_under_nfc`` says composing it could change it. A miss would make
search skip a decomposed match, so these tests check the gate's claims.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from orderflow.functions.text import _fold, fold_text, may_change_under_nfc

BELOW_U0300 = [chr(cp) for cp in range(0x300)]


def test_text_below_u0300_never_changes_under_nfc():
    # A character alone, or any neighbour pair, is all composition can act on.
    for a in BELOW_U0300:
        assert unicodedata.normalize("NFC", a) == a
        for b in BELOW_U0300:
            pair = a + b
            assert unicodedata.normalize("NFC", pair) == pair


def test_gate_flags_every_string_nfc_changes(spark):
    samples = [
        "plain ascii",
        "Sesi\u00f3n cerrada",
        unicodedata.normalize("NFD", "Sesi\u00f3n cerrada"),
        "e\u0301",              # e with a combining acute accent
        "\u1100\u1161",         # Hangul jamo that compose to one syllable
        "\u212b",               # Angstrom sign, rewritten to U+00C5
        "\u0340",               # combining grave tone mark, rewritten alone
        "\uf900",               # CJK compatibility ideograph
        "A\u030a\u0327",        # marks out of canonical order
        "\u4e2d\u6587",         # plain CJK text, unchanged
        "\U0001d15e",           # musical symbol with a singleton decomposition
        "",
        None,
    ]
    df = spark.createDataFrame([(s,) for s in samples], "text string")
    flagged = {r.text: r.gate for r in
               df.select("text", may_change_under_nfc(F.col("text")).alias("gate")).collect()}
    for s in samples:
        if s is not None and unicodedata.normalize("NFC", s) != s:
            assert flagged[s], repr(s)
    assert flagged["plain ascii"] is False
    assert flagged["\u4e2d\u6587"] is False


def test_fold_text_matches_the_python_fold(spark):
    samples = [
        "  Ana  Lopez ",
        "ANA\tLOPEZ",
        "a\x1cb\x1fc",           # ASCII separators Python splits on
        "a\x00b\x7f",            # ASCII controls that are not white space
        "\t\n",
        "",
        "Stra\u00dfe",              # sharp s folds to 'ss'
        "Jos\u00e9\u00a0Mar\u00eda",  # no-break space between the words
        unicodedata.normalize("NFD", "  Jos\u00e9 "),
        "\u0130stanbul",            # dotted capital I
        None,
    ]
    df = spark.createDataFrame([(s,) for s in samples], "text string")
    got = {r.text: r.folded for r in
           df.select("text", fold_text(F.col("text")).alias("folded")).collect()}
    for s in samples:
        assert got[s] == _fold(s), repr(s)
