"""Tests for license family classification on notices held out from training."""

import random

import numpy as np
import pyarrow as pa

from tests.llm.corpora import collect_sorted_by_id, create_documents_df, generate_prose
from tripflow.llm import license_model, license_texts
from tripflow.llm.licenses import scan_licenses

HELD_OUT_EXAMPLES = {
    "The code in this folder is released under the MIT licence, see the file above.": "MIT",
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this "
    "software and associated\ndocumentation files, to use them.": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License"); see below.': "Apache",
    "This work is licensed under the GNU General Public License, version 2.": "GPL",
    "You can redistribute it under the terms of the GNU Lesser General Public License.": "LGPL",
    "Our server is licensed under the GNU Affero General Public License.": "AGPL",
    "Redistribution and use in source and binary forms, with or without changes.": "BSD",
    "This file is subject to the terms of the Mozilla Public License.": "MPL",
    "You may copy this manual under the terms of the GNU Free Documentation License.": "GFDL",
    "The plug-in is licensed under the Eclipse Public License.": "EPL",
    "Photo by a friend, licensed under CC BY-SA 3.0.": "CC-BY-SA",
    "Figures are licensed under CC BY-NC 2.0.": "CC-BY-NC",
    "This essay is licensed under a Creative Commons Attribution 4.0 License.": "CC-BY",
    "Copyright 2020 Some Company. All rights reserved.": "proprietary",
    "The fonts are licensed under the Quillfeather Community License, Version 1.1.": "unknown",
    "Distributed under the terms of the Marmot license.": "unknown",
    "My fishing license ran out while I taught at MIT.": "none",
    "The general public may use the new version of the park.": "none",
    "the of and to in a by for this that with is are": "none",
}


def test_classifies_held_out_license_notices(spark):
    rng = random.Random(1)
    texts = [
        f"{generate_prose(rng, 50)}\n{notice}\n\n{generate_prose(rng, 30)}"
        for notice in HELD_OUT_EXAMPLES
    ]
    predictions = collect_sorted_by_id(
        scan_licenses(create_documents_df(spark, texts)), "license"
    )
    assert dict(zip(HELD_OUT_EXAMPLES, predictions)) == HELD_OUT_EXAMPLES


def test_reports_all_license_paragraphs_and_prefers_known_family(spark):
    text = "Released under the Marmot License.\nSome prose here.\nReleased under the GNU GPL."
    ((license_name, families, findings),) = collect_sorted_by_id(
        scan_licenses(create_documents_df(spark, [text])),
        "license",
        "families",
        "findings",
    )
    assert (license_name, families) == ("GPL", ["GPL", "unknown"])
    assert [finding[:2] for finding in findings] == [(0, "unknown"), (2, "GPL")]


def test_license_grant_overrides_preceding_all_rights_reserved(spark):
    text = "All rights reserved.\nDistributed under the BSD License."
    rows = collect_sorted_by_id(
        scan_licenses(create_documents_df(spark, [text])), "license", "families"
    )
    assert rows == [("BSD", ["BSD", "proprietary"])]


def test_distinguishes_license_titles_differing_by_one_word(spark):
    common_suffix = "GENERAL PUBLIC LICENSE\nVersion 2, June 1991"
    titles = [f"GNU {common_suffix}", f"GNU LIBRARY {common_suffix}"]
    assert collect_sorted_by_id(
        scan_licenses(create_documents_df(spark, titles)), "license"
    ) == ["GPL", "LGPL"]


def test_rejects_prediction_below_template_similarity_threshold(spark):
    docs = create_documents_df(
        spark, ["Permission is hereby granted, free of charge, to any person."]
    )
    assert collect_sorted_by_id(scan_licenses(docs, min_similarity=0.2), "license") == [
        "MIT"
    ]
    assert collect_sorted_by_id(scan_licenses(docs, min_similarity=0.9), "license") == [
        "none"
    ]


def test_confidence_is_calibrated_on_unseen_examples():
    model = license_model.default_model()
    texts, labels = zip(
        *license_model._generate_examples(license_texts.TEMPLATES, random.Random(99))
    )
    probabilities = model.probabilities(pa.array(texts))
    is_correct = np.array(model.classes)[probabilities.argmax(axis=1)] == labels
    assert is_correct.mean() > 0.93
    assert abs(is_correct.mean() - probabilities.max(axis=1).mean()) < 0.03


def test_supports_training_custom_license_family(spark):
    custom_templates = {
        "house": ["Shared under the rules of the Marmot Reading Circle."]
    }
    model = license_model.train_license_model(
        license_texts.TEMPLATES | custom_templates
    )
    docs = create_documents_df(
        spark, ["These notes are shared under the rules of the Marmot Reading Circle."]
    )
    assert collect_sorted_by_id(scan_licenses(docs, model), "license") == ["house"]
