import random
import re
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from choicespark.llm import jobs
from choicespark.llm.licence_notices import FAMILIES, STOP_WORDS
from choicespark.llm.licence_training import train_licence_model
from choicespark.llm.licences import scan_licences
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_prose,
    uses_python_workers,
    assert_same_rows,
)

# Synthetic examples written for these tests.
HELD_OUT = {
    "This project is licensed under the terms of the MIT licence.": "MIT",
    '# Licensed under the Apache License,\n# Version 2.0 (the "License");\n# you may not use it otherwise.': "Apache",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "The toolkit is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "Our server is licensed under the GNU Affero General Public License.": "AGPL",
    "// SPDX-License-Identifier: BSD-2-Clause": "BSD",
    "Photo by A. Person, licensed under CC BY-SA 3.0.": "CC-BY-SA",
    "These notes are licensed under CC BY-NC 3.0.": "CC-BY-NC",
    "This article is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY",
    "Copyright 2020 Example Ltd. ALL RIGHTS RESERVED.": "Proprietary",
    "The author has released this file into the public domain.": "Public-Domain",
    "The engine is licensed under the Mozilla Public License 2.0.": "MPL",
    "A fishing license costs ten dollars.": "unknown",
    "She teaches at MIT.": "unknown",
    "An Apache helicopter flew over the general public.": "unknown",
    "All tables are reserved for guests with voting rights.": "unknown",
    "Licensed under the Orchard Source License.": "unknown",
    "Er kommt mit dem Zug.": "unknown",
}
UNSEEN_TEMPLATES = [
    "We ship the whole toolkit under the {} licence.",
    "All photos on this page are shared under {} 2.0 unless noted.",
    "You may reuse these lecture notes under the conditions of the {} License.",
    "(c) 2019 Jo Example -- {} licensed, see COPYING",
    "Author: A. Person | Licence: {} | Updated yesterday",
    "Our data is offered to everyone subject to the {} license.",
    "This theme uses the {} license.",
    "/* Open-sourced under {}, patches welcome */",
]
LICENCE_NAMES = ["MIT", "GPL", "BSD"]


@pytest.fixture(scope="module")
def model(spark):
    return train_licence_model(documents(spark, []))


def test_classifies_held_out_notices_with_calibrated_probabilities(spark, model):
    rng = random.Random(1)
    rows = [
        (i, f"{random_prose(rng, 40)}.\n{text}\n\n{random_prose(rng, 20)}")
        for i, text in enumerate(HELD_OUT)
    ]
    result = sorted(scan_licences(documents(spark, rows), model).collect())
    assert dict(zip(HELD_OUT, (row.family for row in result))) == HELD_OUT
    confirmed_probs = [
        finding.probability
        for row in result
        for finding in row.findings
        if finding.confirmed
    ]
    assert sum(confirmed_probs) / len(confirmed_probs) > 0.8
    assert model.calibration[0] > 0


def predict_families(spark, model, texts):
    rows = scan_licences(documents(spark, enumerate(texts)), model).collect()
    return {texts[row.doc_id]: row.family for row in sorted(rows)}


def test_handles_spdx_identifiers_headings_negations_and_multiple_notices(spark, model):
    # Synthetic examples written for this test.
    mit = "Released under the MIT License.\n"
    gpl = "Released under the GPL.\n"
    cases = {
        "SPDX-License-Identifier: GPL-2.0": "GPL",
        "SPDX-License-Identifier: GPL-2.0-only": "GPL",
        "SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL",
        "SPDX-License-Identifier: EPL-2.0": "EPL",
        "SPDX-License-Identifier: ISC": "ISC",
        "SPDX-License-Identifier: OSL-2.0": "unknown",
        "SPDX-License-Identifier: MIT-CMU": "unknown",
        "MIT License": "MIT",
        "License: MIT": "MIT",
        '"license": "gplv3"': "GPL",
        "This project is not licensed under the MIT License.": "unknown",
        "The manual isn't MIT-licensed, and this work is no longer in the public domain.": "unknown",
        "It is not released under the GPL but under the Apache License.": "Apache",
        mit + gpl: "MIT",
        gpl + mit: "GPL",
        gpl + mit * 9: "MIT",
        "All rights reserved.\n" + gpl: "GPL",
    }
    assert predict_families(spark, model, list(cases)) == cases


def test_family_ties_are_broken_by_first_occurrence(spark, model):
    saturated_model = replace(
        model,
        weights={ngram: [100 * w for w in row] for ngram, row in model.weights.items()},
    )
    # The first notice has weight 1, which ties with the combined weight of the second, third and sixth.
    texts = [
        "".join(f"Under the {names[k]} License.\n" for k in (0, 1, 1, 2, 2, 1))
        for names in [LICENCE_NAMES, LICENCE_NAMES[::-1]]
    ]
    assert list(predict_families(spark, saturated_model, texts).values()) == [
        LICENCE_NAMES[0],
        LICENCE_NAMES[-1],
    ]


def test_precision_and_recall_on_unseen_templates(spark, model):
    labelled_names = [
        (name, family) for family, entry in FAMILIES.items() for name in entry.names
    ]
    labelled_names += [
        (name, "unknown")
        for name in (
            "Sleepycat",
            "Open Database",
            "Microsoft Public",
            "SIL Open Font",
            "NCSA",
        )
    ]
    cases = {
        template.format(name): family
        for template in UNSEEN_TEMPLATES
        for name, family in labelled_names
    }
    predictions = predict_families(spark, model, list(cases))
    true_positives = sum(
        predictions[text] == family != "unknown" for text, family in cases.items()
    )
    assert (
        true_positives / sum(family != "unknown" for family in predictions.values())
        >= 0.99
    )
    assert true_positives / sum(family != "unknown" for family in cases.values()) >= 0.9


def test_families_excluded_from_training_are_unknown(spark):
    excluded_families = ("LGPL", "CC-BY-SA", "ISC", "Boost", "MPL")
    training_families = {
        name: family
        for name, family in FAMILIES.items()
        if name not in excluded_families
    }
    subset_model = train_licence_model(
        documents(
            spark, [*EDGE_CASE_ROWS, (1, random_prose(random.Random(3), 50_000))]
        ),
        training_families,
    )
    texts = [
        passage for name in excluded_families for passage in FAMILIES[name].passages
    ]
    names = [name for family in excluded_families for name in FAMILIES[family].names]
    texts += [template.format(name) for template in UNSEEN_TEMPLATES for name in names]
    assert set(predict_families(spark, subset_model, texts).values()) == {"unknown"}
    assert (
        list(
            predict_families(
                spark,
                subset_model,
                [UNSEEN_TEMPLATES[0].format(name) for name in LICENCE_NAMES],
            ).values()
        )
        == LICENCE_NAMES
    )


def test_classifies_full_licence_texts(spark, model):
    paths = sorted(Path("/usr/share/common-licenses").glob("*"))
    family_by_path = {
        path: path.name.split("-")[0].replace("CC0", "Public-Domain") for path in paths
    }
    cases = {
        path.read_text(): family
        for path, family in family_by_path.items()
        if family in FAMILIES
    }
    if not cases:
        pytest.skip("this system keeps no licence texts")
    assert list(predict_families(spark, model, list(cases)).values()) == list(
        cases.values()
    )


def test_probabilities_match_python_reference(spark, model):
    rows = sorted(
        scan_licences(
            documents(spark, enumerate(HELD_OUT)), model, max_unknown=1
        ).collect()
    )
    for text, row in zip(HELD_OUT, rows, strict=True):
        tokens = re.findall("[a-z]+", text.lower().replace("licence", "license"))
        tokens = [word for word in tokens if word not in STOP_WORDS]
        known_ngrams = {
            *tokens,
            *map(" ".join, zip(tokens, tokens[1:])),
        } & model.weights.keys()
        odds = np.exp(
            np.sum(
                [model.intercepts, *(model.weights[ngram] for ngram in known_ngrams)],
                axis=0,
            )
        )
        any_licence_prob = 1 - 1 / (
            1 + np.exp(np.polyval(model.calibration, np.log(odds[1:].sum() / odds[0])))
        )
        [finding] = row.findings
        assert finding.family == list(model.families)[odds[1:].argmax()]
        assert finding.probability == pytest.approx(
            any_licence_prob * odds[1:].max() / odds[1:].sum()
        )


def test_training_warns_when_not_converged(spark, model):
    assert model.converged
    with pytest.warns(RuntimeWarning, match="still improving"):
        assert not train_licence_model(documents(spark, []), max_iterations=2).converged


def test_prediction_requires_template_confirmation(spark, model):
    [row] = scan_licences(documents(spark, [(1, "gnu affero agpl")]), model).collect()
    assert (row.family, row.families) == ("unknown", [])
    assert [(finding.family, finding.confirmed) for finding in row.findings] == [
        ("AGPL", False)
    ]


def test_detects_sample_notices_without_false_positives(
    spark, larger_sample_dir, sample_docs
):
    key_phrases = {
        "Apache": "apache license, version",
        "CC-BY-NC": "under cc by-nc",
        "GPL": "gnu general public",
        "MIT": "the mit license",
        "Proprietary": "all rights reserved",
    }
    result = jobs.licence_scan(spark, larger_sample_dir)
    expected = [
        (
            doc["doc_id"],
            [
                family
                for family in key_phrases
                if key_phrases[family] in doc["text"].lower()
            ],
        )
        for doc in sample_docs
    ]
    assert_same_rows(result.select("doc_id", "families").collect(), expected)
    assert not uses_python_workers(result)


def test_edge_case_rows(spark, model):
    long_text = (
        random_prose(random.Random(2), 100_000)
        + ".\nReleased under the MIT License.\nAll rights reserved."
    )
    result = scan_licences(
        documents(spark, [*EDGE_CASE_ROWS, (1, long_text), (2, "\n" * 100_000)]), model
    )
    expected = [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS] + [
        (1, ["MIT", "Proprietary"]),
        (2, []),
    ]
    assert_same_rows(result.select("doc_id", "families").collect(), expected)


def test_empty_table(spark, model):
    assert scan_licences(documents(spark, []), model).collect() == []
