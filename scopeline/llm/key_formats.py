"""Detect private keys and signed tokens by validating their structure.

Every nested length field must match its content exactly, which rejects random or truncated data.
Public keys and certificates are also rejected.
"""

import base64
import json
import re

# ASN.1 tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Valid signature lengths in bytes, keyed by a regex for the JSON Web Signature algorithm name.
_SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256K?": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA|Ed25519|Ed448": [64, 114],
    "[RP]S(256|384|512)": range(128, 2049),
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe Base64 with optional padding. Raise ``ValueError`` on invalid input."""
    unpadded = text.rstrip("=")
    return base64.b64decode(
        unpadded.replace("-", "+").replace("_", "/") + "=" * (-len(unpadded) % 4),
        validate=True,
    )


def _read_bytes(data: memoryview, count: int) -> tuple[memoryview, memoryview]:
    if count > len(data):
        raise ValueError("a length runs past the end")
    return data[:count], data[count:]


def _parse_der_elements(data: memoryview) -> list[tuple[int, memoryview]]:
    """Parse all of ``data`` as consecutive DER elements and return their ``(tag, body)`` pairs."""
    elements = []
    while data:
        (tag, length), data = _read_bytes(data, 2)
        if length >= 0x80:
            length_bytes, data = _read_bytes(data, length - 0x80)
            if (length := int.from_bytes(length_bytes)) < 0x80:
                raise ValueError("not the shortest form of a length")
        body, data = _read_bytes(data, length)
        elements.append((tag, body))
    return elements


def _der_key_kind(data: memoryview) -> str | None:
    ((outer_tag, content),) = _parse_der_elements(data)
    if outer_tag != _SEQUENCE:
        return None
    tags, bodies = zip(*_parse_der_elements(content), strict=True)
    has_version = bodies[0] in (b"\0", b"\1")
    if has_version and tags[:9] == (_INTEGER,) * 9:
        return "rsa_key"
    if has_version and tags == (_INTEGER,) * 6:
        return "dsa_key"
    if (
        has_version
        and tags[:2] == (_INTEGER, _OCTETS)
        and len(bodies[1]) >= 20
        and set(tags[2:]) <= {0xA0, 0xA1}
    ):
        return "ec_key"
    if has_version and tags[:3] == (_INTEGER, _SEQUENCE, _OCTETS):
        (algorithm_tag, _), *_ = _parse_der_elements(bodies[1])
        return (
            "pkcs8_key"
            if algorithm_tag == _OBJECT_ID and len(_parse_der_elements(bodies[2])) == 1
            else None
        )
    if tags == (_SEQUENCE, _OCTETS):
        (scheme_tag, scheme), *_ = _parse_der_elements(bodies[0])
        return (
            "encrypted_key"
            if scheme_tag == _OBJECT_ID and bytes(scheme).startswith(_PASSWORD_SCHEMES)
            else None
        )
    return None


def _skip_ssh_strings(data: memoryview, count: int) -> memoryview:
    for _ in range(count):
        length_bytes, data = _read_bytes(data, 4)
        _, data = _read_bytes(data, int.from_bytes(length_bytes))
    return data


def _openssh_key_kind(data: memoryview) -> str | None:
    # Layout: cipher name, KDF name, KDF options, key count, public keys, private key section.
    count_bytes, data = _read_bytes(
        _skip_ssh_strings(data[len(_OPENSSH_MAGIC) :], 3), 4
    )
    num_keys = int.from_bytes(count_bytes)
    return (
        "openssh_key"
        if num_keys and not _skip_ssh_strings(data, num_keys + 1)
        else None
    )


def private_key_kind(data: bytes) -> str | None:
    """Return the key format if the whole of ``data`` parses as a private key, otherwise ``None``."""
    parse = _openssh_key_kind if data.startswith(_OPENSSH_MAGIC) else _der_key_kind
    try:
        return parse(memoryview(data))
    except ValueError:
        return None


def is_signed_token(text: str) -> bool:
    """Check whether ``text`` is a compact JSON Web Signature with a valid signature length for its algorithm."""
    try:
        header, _, signature = map(from_base64, text.split("."))
        algorithm = json.loads(header)["alg"]
        return any(
            re.fullmatch(pattern, algorithm) and len(signature) in sizes
            for pattern, sizes in _SIGNATURE_BYTES.items()
        )
    except (ValueError, KeyError, TypeError, RecursionError):
        return False
