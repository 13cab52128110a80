"""Credentials within connection strings."""

from millrace.llm.secret_scan import scan_secrets


def test_connection_strings_hold_credentials(spark):
    # Credentials made up for the test.
    texts = [
        "db = postgres://admin:S3cr3tPassw0rdXy9kQ2@db.example.com:5432/app", "redis://:hunter2@cache.test/0",
        "mysql://user:pa55@db.test", "see https://example.com:8080/a@b", "ssh://git@example.com/x",
    ]
    rows = scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in rows}
    assert found == {
        0: [("endpoint", texts[0][5:]), ("login", "admin"), ("key", "S3cr3tPassw0rdXy9kQ2")],
        1: [("key", "hunter2")],
        2: [("endpoint", texts[2]), ("login", "user"), ("key", "pa55")],
        3: [], 4: [],
    }
