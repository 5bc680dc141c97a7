"""Field-level AES encryption with Base64-encoded ciphertext."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from lakeward.functions.sql import literals, matches

PASSPHRASE_LENGTH = 16
BLOCK_BYTES = 16
# Padding scheme for each AES mode.
_PADDINGS = {"ECB": "PKCS", "GCM": "NONE"}


def from_base64(text: str) -> str:
    """Decode standard padded Base64; return null if it is malformed or contains whitespace."""
    is_valid = (
        f"octet_length({text}) % 4 = 0 AND {matches(text, '[A-Za-z0-9+/]*={0,2}')}"
    )
    return f"IF({is_valid}, unbase64({text}), NULL)"


@dataclass(frozen=True)
class FieldCipher:
    """AES cipher configuration for a set of fields.

    Attributes:
        passphrase: Must be exactly 16 characters.
        fields: Semicolon-separated field names in the row image.
        mode: ``ECB`` is deterministic, which allows lookups on ciphertext but reveals which values
            are equal. ``GCM`` hides equality and detects tampering.
    """

    passphrase: str = field(repr=False)
    fields: str
    mode: str = "ECB"

    def __post_init__(self) -> None:
        if len(self.passphrase) != PASSPHRASE_LENGTH:
            raise ValueError(f"a passphrase must have {PASSPHRASE_LENGTH} characters")
        if not self.members:
            raise ValueError("name at least one field to encrypt or decrypt")
        if self.mode not in _PADDINGS:
            raise ValueError(
                f"unknown cipher mode {self.mode!r}; use one of {list(_PADDINGS)}"
            )

    @property
    def members(self) -> list[str]:
        return [name.strip() for name in self.fields.split(";") if name.strip()]

    def encrypted(self, plaintext: str) -> str:
        ciphertext = f"aes_encrypt(CAST({plaintext} AS BINARY), {self._arguments()})"
        return f"replace(base64({ciphertext}), '\\r\\n', '')"

    def decrypted(self, ciphertext: str) -> str:
        """Decrypt a value, returning null on any failure. Empty strings are returned unchanged.

        A wrong key passes the padding check for about 1 in 256 values, so the result must also
        be valid UTF-8.
        """
        plaintext = f"try_aes_decrypt({from_base64(ciphertext)}, {self._arguments()})"
        return (
            f"IF({ciphertext} = '', '', try_validate_utf8(CAST({plaintext} AS STRING)))"
        )

    def _arguments(self) -> str:
        seed = hashlib.sha1(self.passphrase.encode("utf-8")).digest()
        key = hashlib.sha1(seed).digest()[:BLOCK_BYTES]
        return f"X'{key.hex()}', '{self.mode}', '{_PADDINGS[self.mode]}'"


@dataclass(frozen=True)
class Rekey:
    """Decrypt one set of fields, then encrypt another, possibly overlapping, set.

    Both steps run in a single expression, so a field in both sets is never shuffled, cached or
    written to disk as plaintext.
    """

    decrypt: FieldCipher | None = None
    encrypt: FieldCipher | None = None

    @property
    def members(self) -> list[str]:
        ciphers = (cipher for cipher in (self.decrypt, self.encrypt) if cipher)
        return list(
            dict.fromkeys(name for cipher in ciphers for name in cipher.members)
        )

    def value(self, name_expr: str, text: str) -> str:
        """Rekey ``text`` if the SQL expression ``name_expr`` evaluates to a configured field."""
        if self.decrypt:
            is_configured = f"{name_expr} IN ({literals(self.decrypt.members)})"
            text = f"IF({is_configured}, {self.decrypt.decrypted(text)}, {text})"
        if self.encrypt:
            is_configured = f"{name_expr} IN ({literals(self.encrypt.members)})"
            text = f"IF({is_configured}, {self.encrypt.encrypted(text)}, {text})"
        return text

    def image(self, image: str) -> str:
        """Rekey the configured fields of a row image, given as a map of strings."""
        if not self.members:
            return image
        return f"transform_values({image}, (_name, _text) -> {self.value('_name', '_text')})"
