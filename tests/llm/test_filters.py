"""Quality rules, language identification, quality scores and licence scans."""

from __future__ import annotations

import random
import re

import pytest

from fundflow.llm import fertility_rules, language_id, license_templates, quality_classifier
from tests.llm.conftest import ODD_TEXTS, prose, tokenizer

PIECES = "piece_bpe_32k.model"


def repeated_by_hand(words: list[str]) -> int:
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)})


def test_base_measures(odd_documents):
    for row in fertility_rules.fertility_verdicts(odd_documents, tokenizer(PIECES)).collect():
        text, found = ODD_TEXTS[row.doc.doc_id] or "", row.found
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert (found.n_words, found.word_chars) == (len(words), sum(map(len, words)))
        assert found.base_failed == (len(words) < 20 or 100 * found.n_repeat_words > 30 * len(words))
        assert not (found.kept and found.base_failed)


def test_repetition_counts():
    line = "a b c d e f g h i"
    for text in [line, f"{line} {line}", f"x {line} y {line} z", "w " * 30, "a b"]:
        assert fertility_rules.repeated_words(text.encode().split()) == repeated_by_hand(text.split())
    assert fertility_rules.repeated_lines("a\n\nb\na\n \n \nb\na") == 3


def test_rules_keep_prose_and_drop_debris(spark):
    # Made-up debris: table cells and symbol runs.
    rows = [
        (1, "The committee met on Tuesday to discuss the new library and its opening hours for the coming year. " * 1
            + "Several members asked how the building would be heated during winter and who would pay for it.", "en"),
        (2, " ".join(f"{i}|#%{i}$$" for i in range(60)), "en"),
        (3, "Комитет собрался во вторник, чтобы обсудить новую библиотеку и часы её работы в следующем году, "
            "а также расходы на отопление здания зимой и на ремонт крыши весной.", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = fertility_rules.well_formed(docs, tokenizer(PIECES))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_rules_keep_clean_texts_of_rare_words(spark):
    # Made-up texts, clean but full of names and technical terms, which take many tokens.
    texts = {
        "en": "Agnieszka Wojciechowska, Krzysztof Szczepański and Zbigniew Brzęczyszczykiewicz met Nguyễn Thị Hạnh, "
              "Þórbjörg Guðmundsdóttir and Xóchitl Quetzalcóatl near Llanfairpwllgwyngyll, Przemyśl and Szczebrzeszyn.",
        "de": "Agnieszka Wojciechowska, Krzysztof Szczepański und Zbigniew Brzęczyszczykiewicz trafen Nguyễn Thị Hạnh, "
              "Þórbjörg Guðmundsdóttir und Xóchitl Quetzalcóatl bei Llanfairpwllgwyngyll, Przemyśl und Szczebrzeszyn.",
        "fr": "Agnieszka Wojciechowska, Krzysztof Szczepański et Zbigniew Brzęczyszczykiewicz ont vu Nguyễn Thị Hạnh, "
              "Þórbjörg Guðmundsdóttir et Xóchitl Quetzalcóatl à Llanfairpwllgwyngyll, Przemyśl et Szczebrzeszyn.",
        "es": "Agnieszka Wojciechowska, Krzysztof Szczepański y Zbigniew Brzęczyszczykiewicz vieron a Nguyễn Thị Hạnh, "
              "Þórbjörg Guðmundsdóttir y Xóchitl Quetzalcóatl en Llanfairpwllgwyngyll, Przemyśl y Szczebrzeszyn.",
    }
    rows = [(text, lang) for lang, text in texts.items()] + [(text, None) for text in texts.values()]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert fertility_rules.well_formed(docs, tokenizer(PIECES)).count() == len(rows)


def phrases_by_hand(text: str, sample: str) -> int:
    count = at = 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in sample:
            end += 1
        at, count = end, count + 1
    return count


def test_cross_parsing_counts_longest_matches():
    samples = {lang: prose(300, lang)[:-1] for lang in ("de", "en")}
    parser = language_id.CrossParser.learn(samples)
    texts = [prose(n, lang, 9)[:-1] for n in (1, 5, 60) for lang in samples]
    found, letters = parser.phrases([*texts, "", "\u0301 123"])
    assert found[: len(texts)].tolist() == [[phrases_by_hand(t, s) for s in samples.values()] for t in texts]
    assert letters[-2:].tolist() == [0, 0]


def test_languages_are_told_apart(spark, odd_documents, no_documents):
    rows = [(i, prose(80, lang, i), lang) for i in range(40) for lang in ("de", "en")]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify_languages(odd_documents, labelled).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 5, 7, 11)] == ["und", "und", "und", "en", "de", "en"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language_id.identify_languages(no_documents, labelled).count() == 0
    assert {r.lang_pred for r in language_id.identify_languages(labelled, no_documents).collect()} == {"und"}


def test_automata_grow_with_the_samples_alone():
    draw = random.Random(6)
    # Made-up languages with thousands of letters each.
    samples = {f"x{k}": "".join(chr(0x4E00 + 3_000 * k + int(draw.expovariate(0.002)) % 3_000) for _ in range(9_000)) for k in range(6)}
    parser = language_id.CrossParser.learn(samples)
    assert sum(x.nbytes for x in (parser.first, parser.base, parser.owner, parser.target)) < 4_000_000
    texts = [text[500:560] + text[7_000:7_030] for text in samples.values()]
    assert parser.phrases(texts)[0].argmin(axis=1).tolist() == list(range(6))


def test_copies_do_not_crowd_out_a_language(spark):
    texts = [prose(60, "de", i) for i in range(40)]
    rows = [(text, "de") for text in texts + texts[:1] * 8_000]
    sample = language_id.labelled_samples(spark.createDataFrame(rows, "text string, lang string"))["de"]
    assert all(language_id.plain(text) in sample for text in texts)


def test_quality_scores_on_unseen_rows(spark, odd_documents, no_documents):
    # Made-up labels: plain prose is good, shouting is not.
    texts = [prose(50, seed=i) if i % 2 else prose(50, seed=i).upper().replace(" ", "!! ") for i in range(160)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, quality int")
    model = quality_classifier.train(*quality_classifier.labelled_sample(docs, labels), steps=2_000)
    unseen = quality_classifier.scored(docs, model).where("doc.doc_id >= 120").collect()
    assert all((r.score >= 0.7) == bool(r.doc.doc_id % 2) for r in unseen)
    odd = quality_classifier.scored(odd_documents, model).collect()
    assert len({r.score for r in odd if r.doc.doc_id in (0, 1, 2)}) == 1
    assert quality_classifier.good_documents(odd_documents, model).columns == odd_documents.columns
    assert quality_classifier.scored(no_documents, model).count() == 0
    untrained = quality_classifier.train(*quality_classifier.labelled_sample(no_documents, labels))
    assert untrained.scores(["a", ""]).tolist() == pytest.approx([0.5, 0.5])


def test_license_phrases_and_templates(spark, odd_documents, no_documents):
    texts = {
        1: "Released under the MIT License. Again: under  the\nmit-license!",
        2: "under the GNU General Public License as published by the Free Software Foundation, either version 3",
        3: "under the GNU General Public License as published by the Foundation, version 3",
        4: "Neither the name of Ash & Elm nor the names of its contributors may be used to endorse or promote "
           "products derived from this software without specific prior written permission.",
        5: "Neither the name of Ash nor the names of its helpers may be used to endorse or promote products",
        6: "CC BY-NC 4.0; Apache License, Version 2.0",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in license_templates.license_findings(docs).collect()}
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].last_word) == (10, 2, 1, 6)
    assert [found[i].labels for i in range(1, 7)] == ["mit", "gpl-3", "", "bsd-3", "", "apache-2,cc-by-nc"]
    assert [found[i].score for i in range(1, 7)] == [0.5, 1.0, 0.0, 1.0, 0.0, 0.5]
    assert [tuple(s) for s in found[2].spans] == [("gpl-3", 0, 16)]
    odd = license_templates.license_findings(odd_documents).collect()
    assert {(r.n_base, r.first_word, r.labels) for r in odd} == {(0, None, "")}
    assert license_templates.license_findings(no_documents).count() == 0


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

BSD_3 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def labels_of(text: str) -> str:
    automata = [(k, license_templates.TokenAutomaton.compile(t)) for k, v in license_templates.TEMPLATES.items() for t in v]
    return license_templates.scan(text, {}, automata)[5]


def test_licences_count_only_with_their_whole_wording():
    names = BSD_3[BSD_3.index("3. Neither") : BSD_3.index("THIS SOFTWARE IS")]
    assert [labels_of(t) for t in (MIT, BSD_3, BSD_3.replace(names, ""), names)] == ["mit", "bsd-3", "bsd-2", "bsd-3"]
    # The JSON License, then made-up changes: a disclaimer left out or reworded.
    json = MIT.replace("THE SOFTWARE IS", "The Software shall be used for Good, not Evil.\n\nTHE SOFTWARE IS", 1)
    assert json != MIT and labels_of(json) == ""
    for text in (MIT, BSD_3, BSD_3.replace(names, "")):
        assert labels_of(text.split("SOFTWARE IS PROVIDED")[0]) == ""
        assert labels_of(text.replace("IN NO EVENT SHALL", "ONLY IN COURT SHALL")) == ""
