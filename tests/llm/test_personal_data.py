import hashlib
import re

from dossier.llm import personal_data


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def expected_spans(text):
    """The same finds by the plain forms, one kind after the other."""
    text = text or ""
    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 16 <= len(re.sub("[^0-9]", "", v)) <= 19 and luhn(re.sub("[^0-9]", "", v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 8 <= len(re.sub("[^0-9]", "", v)) <= 15),
    }
    return [
        f"{kind}:{m.start()}:{m.end()}"
        for kind, (form, valid) in forms.items()
        for m in re.finditer(form, text)
        if valid(m[0])
    ]


# Made up for the test; none of these belongs to anybody.
TEXTS = [
    None, "", "none here", "é😀 a.b@c.d-e.org, x@y", "a@b.c_d@e.f a@b.c@d.e -@-.-", "@a.b a@.b",
    "1.2.3.4.5 300.1.1.1 0001.02.3.255 1.2.3", "4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111x",
    "411111111111111 11111", "+1 (555) 010-9999. +12 345 +1234567890123456 +1..2", "+49 30 1234567+49 30 7654321",
    "7" * 3000, "a" * 3000 + "@" + "b" * 3000, "x@" * 500 + "y.z", "1." * 999, "+1" + "." * 2000,
]


def test_forms_equal_the_plain_search(spark):
    documents = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in personal_data.find(documents).collect():
        found = [f"{s.kind}:{s.start}:{s.end}" for s in row.by_form]
        assert found == expected_spans(TEXTS[row.doc_id]), TEXTS[row.doc_id]


def test_corpus_spans(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{root}/documents.parquet").collect()}
    rows = personal_data.document_spans(spark, root).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = expected_spans(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert row.n_email == sum(s.startswith("email") for s in expected)


def labelled_documents(spark):
    """Invented numbers behind invented labels; some have a known form, some do not."""
    rows = [(i, f"call\nphone: +1 555 010 {1000 + i} now") for i in range(40)]
    rows += [(100, "my phone: 555-010-77777 now"), (101, "part no: 12345678 fits"), (102, "phone 99999999")]
    rows += [(200 + i, f"part no: {20000000 + i}") for i in range(20)]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_trusted_labels_discover_other_forms(spark):
    found = {row.doc_id: row.spans for row in personal_data.find(labelled_documents(spark)).collect()}
    assert [tuple(s) for s in found[100]] == [("id", 10, 23)]
    assert found[101] == found[102] == found[200] == []


def test_learned_numbers_in_groups(spark):
    """Invented numbers in the usual forms behind a trusted label are found whole."""
    numbers = ["(212) 555-0143", "020 7946 0958", "01234 567890", "(212)555-0143", "0044 (0)20 7946 0958", "555.010.7777"]
    rows = [(1000 + i, f"phone: {number} now") for i, number in enumerate(numbers)]
    rows += [(2000, "phone: 5550107 192.168.1.1"), (2001, "phone: 5550107 2024-05-06"), (2002, "phone: 5550107 12:30"), (2003, "phone: 12 34")]
    documents = labelled_documents(spark).union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {row.doc_id: [tuple(s) for s in row.spans if s.kind == "id"] for row in personal_data.find(documents).collect()}
    for i, number in enumerate(numbers):
        assert found[1000 + i] == [("id", 7, 7 + len(number))], number
    assert found[2000] == found[2001] == found[2002] == [("id", 7, 14)]
    assert found[2003] == []


def test_labels_trusted_through_a_long_chain(spark):
    """Invented labels: each is trusted only once the one before has made five of its values known."""
    texts = []
    for n, label in enumerate(["aa", "bb", "cc", "dd", "ee", "ff"]):
        known = range(20 if n == 0 else 15)
        texts += [f"{label}: +1 555 {n}{i:02} 1000" for i in known]
        texts += [f"{label}: {m}000{i}77" for m in ([n] if n == 0 else [n - 1, n]) for i in range(5)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = personal_data.find(documents).collect()
    assert all(len(row.spans) == 1 for row in rows) and len(rows) == len(texts)


def test_masking_keeps_rows_and_columns(spark, odd_documents):
    rows = [(1, "x a@b.cc y", 5), (1, "x a@b.cc y", 5), (2, None, 6), (3, "é😀 +1 555 010 9999", 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, label int")
    masked = personal_data.mask(documents)
    assert masked.columns == documents.columns
    assert sorted(map(tuple, masked.collect()), key=str) == sorted(
        [(1, "x [EMAIL] y", 5), (1, "x [EMAIL] y", 5), (2, None, 6), (3, "é😀 [PHONE]", 7)], key=str
    )
    assert personal_data.mask(odd_documents).count() == odd_documents.count()
    assert personal_data.find(odd_documents.limit(0)).collect() == []


def test_many_matches_in_one_text(spark):
    """An invented text with more matches than one run holds."""
    text = " ".join(f"a{i}@mail{i}.example и 10.0.{i % 256}.{i % 99}" for i in range(1500))
    expected = [(kind, m.start(), m.end()) for kind, pattern in (("email", r"[a-z0-9]+@[a-z0-9.]+"), ("ip", r"(?<= )10[0-9.]+")) for m in re.finditer(pattern, text)]
    documents = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert [tuple(span) for span in personal_data.find(documents).first()["by_form"]] == expected
