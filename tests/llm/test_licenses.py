"""Licence phrases and passages.  Names and texts around the licences are made up for the test."""

import re

import pytest

from prodflow.llm import licenses as L

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
BSD2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
 * Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
 2. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution."""
BSD3 = BSD2 + """
3. Neither the name of the Quibble Lamp Society nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
GPL = """Quibble is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the License, or later."""


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def words_of(text):
    return WORD.findall(lower(text))


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as n_words", "2 as phrases")
    return {r.doc_id: r for r in L.find_licenses(docs).collect()}


def test_passages(spark):
    broken = MIT.replace("without limitation", "without any limitation")
    texts = [MIT, "// (c) 2020\n" + MIT.upper().replace("\n", "\n * ") + " More text.", broken, BSD2, BSD3, GPL, MIT + "\n\n" + BSD3,
             "Text licensed under CC BY-NC 4.0.", "licensed under CC BY", "licensed under a licence", MIT[:300], MIT + MIT]
    rows = found(spark, texts)
    labels = [[p.label for p in rows[k].passages] for k in range(len(texts))]
    assert labels == [["mit"], ["mit"], [], ["bsd-2-clause"], ["bsd-3-clause"], ["gpl"], ["mit", "bsd-3-clause"], ["cc-by-nc"], ["cc-by"], [], [], ["mit", "mit"]]
    for k, row in rows.items():
        for p in row.passages:
            inside = words_of(texts[k])[p.first:p.last + 1]
            assert inside[0] in ("permission", "redistribution", "is", "licensed")
            assert inside[-1] in ("software", "distribution", "permission", "license", "nc", "by")


def test_phrases_and_counts(spark):
    texts = ["MIT-License", "the mit, license! mit\nLICENSE mit license.", "mit licenses", "İmit license", "Kmit license", "general public license apache license",
             None, "", " .,;\x7f", "é — ß", "mit license " * 3000, "mit_license\x00mit\x00license", "a" * 200_000 + " apache license"]
    rows = found(spark, texts)
    for k, text in enumerate(texts):
        words = words_of(text or "")
        expected = sorted((label, i) for label, phrase in L.PHRASES.items() for i in range(len(words))
                          if words[i:i + len(phrase.split())] == phrase.split())
        assert rows[k].n_words == len(words)
        assert sorted((p.label, p.first) for p in rows[k].phrases) == expected


def test_automaton_equals_regular_expression():
    """The same language as the template written as a pattern."""
    import itertools
    template = L.Template("x", "a [[b {{1}}]] {{2}} c [[a]]")
    pattern = re.compile(r"a( b( \w)?)?( \w){0,2} c( a)?(?![^ ])")
    for size in range(1, 7):
        for words in itertools.product("abc", repeat=size):
            text = " ".join(words)
            longest = max((len(text[:end].split()) for end in range(1, len(text) + 1) if pattern.fullmatch(text[:end])), default=0)
            assert template._accepted(f" {text} ".encode(), 0) == longest, text


@pytest.mark.parametrize("markup", ["[[a]] b", "{{2}} b", "a [[b"])
def test_refuses_templates_without_a_fixed_start(markup):
    with pytest.raises(ValueError):
        L.Template("x", markup)
