"""Short license notices with typing errors."""

from millrace.llm.license_scan import scan_licenses


def test_short_notices_are_found_despite_errors(spark):
    # Notices with errors made up for the test, then those of related licenses.
    texts = {
        "Distributed under the MIT Licence": {"mit"}, "Use it under teh MIT license.": {"mit"},
        "Available under the Apache Licence, Version 2.0": {"apache-2"}, "Text: CCBY-NC": {"cc-by-nc"},
        "All rights reserved": {"all-rights-reserved"}, "Released under the MPL license": set(),
        "Licensed under the Apache License, Version 1.1": set(),
        "Licensed under a Creative Commons Attribution-NonCommercial licence": {"cc-by-nc"},
        "Licensed under a Creative Commons Attribution-ShareAlike licence": set(),
        "Licensed under a Creative Comons Attribution notice": {"cc-by"},
        "Distributed under the MPL license": set(), "Apache License, Version 1.1": set(), "Text: CC BY-ND": set(),
    }
    rows = scan_licenses(spark.createDataFrame([(text,) for text in texts], "text string"), id_col="text").collect()
    assert {r.text: {p.label for p in r.places} for r in rows} == texts
