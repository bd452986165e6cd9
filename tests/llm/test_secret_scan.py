"""All keys, tokens and passwords in this module are synthetic test data, not real credentials."""

import base64
import hashlib
import json
import random
import re
import textwrap
from functools import reduce

import pytest
from hypothesis import given
from hypothesis import strategies as st

from scopeline.llm.key_formats import is_signed_token, private_key_kind
from scopeline.llm.queries import secret_report
from scopeline.llm.secret_scan import PATTERN_KINDS, find_secrets, redact_secrets
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_with_conflicts,
    make_documents,
    collect_retained_documents,
)

random_bytes = random.Random(8).randbytes


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    length_bytes = len(body).to_bytes((len(body).bit_length() + 7) // 8)
    return (
        bytes([tag])
        + (
            bytes([len(body)])
            if len(body) < 128
            else bytes([128 + len(length_bytes)]) + length_bytes
        )
        + body
    )


def encode_ssh_strings(*strings: bytes) -> bytes:
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def armoured(data: bytes) -> str:
    return "\n".join(
        [
            "-----BEGIN TEST KEY-----",
            *textwrap.wrap(b64(data), 64),
            "-----END TEST KEY-----",
        ]
    )


def make_jwt(header, signature_length: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub": "nobody"}',
        random_bytes(signature_length),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


RSA = encode_der(
    0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(64)) for _ in range(8))
)
RSA_ALGORITHM = encode_der(
    0x30, encode_der(6, bytes.fromhex("2a864886f70d010101")), encode_der(5)
)
SSH_PREAMBLE = (
    b"openssh-key-v1\0" + encode_ssh_strings(b"none", b"none", b"") + (1).to_bytes(4)
)
KEYS = {
    "rsa_key": RSA,
    "dsa_key": encode_der(
        0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(40)) for _ in range(5))
    ),
    "ec_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
    ),
    "pkcs8_key": encode_der(
        0x30, encode_der(2, b"\0"), RSA_ALGORITHM, encode_der(4, RSA)
    ),
    "encrypted_key": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, random_bytes(200)),
    ),
    "openssh_key": SSH_PREAMBLE
    + encode_ssh_strings(random_bytes(51), random_bytes(136)),
}
PUBLIC_KEY = encode_der(0x30, RSA_ALGORITHM, encode_der(3, random_bytes(140)))


@pytest.mark.parametrize("kind", KEYS)
def test_private_key_kind_rejects_truncated_or_padded_keys(kind):
    key = KEYS[kind]
    assert private_key_kind(key) == kind
    assert private_key_kind(key + b"\0") is None
    assert not any(private_key_kind(key[:length]) for length in range(len(key)))


@given(st.binary(max_size=40), st.sampled_from([b"", b"\x30", SSH_PREAMBLE[:15]]))
def test_parsers_handle_arbitrary_bytes(data, prefix):
    assert private_key_kind(prefix + data) in (None, *KEYS)
    assert not is_signed_token(f"{b64(data)}.e30.{b64(data)}")


def test_jwt_signature_length_must_match_algorithm():
    assert is_signed_token(make_jwt({"alg": "HS256"}, 32)) and is_signed_token(
        make_jwt({"alg": "RS256"}, 256)
    )
    for header, length in [
        ({"alg": "HS256"}, 33),
        ({"alg": "none"}, 32),
        ({"typ": "JWT"}, 32),
        ([1], 32),
    ]:
        assert not is_signed_token(make_jwt(header, length))


def test_only_candidates_that_parse_are_reported(spark):
    secrets = [
        (kind, encode(key))
        for kind, key in KEYS.items()
        for encode in (b64, armoured, bytes.hex)
    ]
    secrets += [
        ("signed_token", make_jwt({"alg": "HS256", "typ": "JWT"}, 32)),
        ("rsa_key", armoured(RSA).replace("\n", "\\n")),
        ("rsa_key", "\n".join(textwrap.wrap(b64(RSA), 76))),
        ("rsa_key", b64(armoured(RSA).encode())),
        ("rsa_key", RSA.hex().upper()),
    ]
    non_secrets = [
        b64(random_bytes(300)),
        armoured(PUBLIC_KEY),
        armoured(RSA[:-1]),
        make_jwt({"alg": "HS256"}, 40),
        *EDGE_CASE_TEXTS,
    ]
    non_secrets.append(
        reduce(lambda text, _: b64(text.encode()), range(30), "nothing to see " * 4)
    )
    results = collect_sorted_by_id(
        find_secrets(
            make_documents(
                spark, [*(f"😀 é: {text} end" for _, text in secrets), *non_secrets]
            )
        )
    )
    validated_spans = [
        [tuple(span) for span in row.secrets if span.kind not in PATTERN_KINDS]
        for row in results
    ]
    assert validated_spans == [[(kind, 5, 5 + len(text))] for kind, text in secrets] + [
        []
    ] * len(non_secrets)


def test_report_matches_reference_regexes(spark, tmp_path):
    rng = random.Random(9)
    fragments = [
        "Token",
        "API_key",
        "paſſword",
        "toKen",
        "secret",
        "'",
        '"',
        " ",
        "=",
        " : ",
        "\n",
        "é😀",
        "AKIA",
    ]
    fragments += ["0123abcd", "0123abcd", "QWERTY12", "x.-/+_"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(1500)),
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    patterns = [
        (
            "assign",
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            12,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    report = collect_sorted_by_id(secret_report(spark, str(tmp_path)))
    for text, row in zip(texts, report, strict=True):
        matches = [
            (kind, match, min_length)
            for kind, pattern, min_length in patterns
            for match in re.finditer(pattern, text or "")
        ]
        spans = sorted(
            (
                (kind, *m.span())
                for kind, m, min_length in matches
                if len(m[1]) >= min_length
            ),
            key=lambda s: s[1],
        )
        assert row.spans == ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert list(row[1:4]) == [row.spans.count(kind) for kind in PATTERN_KINDS]
    assert all(any(row[f"n_{kind}"] for row in report) for kind in PATTERN_KINDS)


def test_report_assignment_span_starts_at_keyword(spark, tmp_path):
    expected = {
        'é😀 Token = "0123456789abcdef"': (1, 0, 1, "assign:3:28,hex:12:28"),
        "my_api_key:AKIAQQQQQQQQQQQQQQ": (1, 1, 0, "assign:3:29,access:11:29"),
        "000000000000000apikey=xxxxxxxxxxxx": (1, 0, 1, "hex:0:16,assign:15:34"),
        "password=xxxxxxxxxxx passwd=xxxxxxxxxxxx": (1, 0, 0, "assign:21:40"),
    }
    make_documents(spark, expected).write.parquet(f"{tmp_path}/documents.parquet")
    assert [
        row[1:] for row in collect_sorted_by_id(secret_report(spark, str(tmp_path)))
    ] == [
        (*counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for *counts, spans in expected.values()
    ]


def test_assignment_span_covers_only_value_by_default(spark):
    (row,) = find_secrets(make_documents(spark, ["token=0123456789abcdef"])).collect()
    assert [tuple(span) for span in row.secrets] == [("assign", 6, 22), ("hex", 6, 22)]


def test_redaction_merges_overlapping_secrets(spark):
    text_with_secrets = f'é token = "{"ab12" * 8}" and {armoured(RSA)}!'
    docs = make_documents_with_conflicts(
        spark,
        [(1, text_with_secrets), (1, text_with_secrets), (None, "clean"), (2, None)],
    )
    redacted = 'é token = "[SECRET]" and [SECRET]!'
    assert collect_retained_documents(redact_secrets(docs)) == [
        (1, redacted),
        (1, redacted),
        (2, None),
        (None, "clean"),
    ]
