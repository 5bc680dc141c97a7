"""Tests for field encryption. All passphrases are dummy test values."""

import pytest

from lakeward.functions.cipher import FieldCipher
from tests.helpers import collect_rows
from tests.model.aes import encrypt

PASSPHRASE = "0123456789abcdef"
CIPHER = FieldCipher(PASSPHRASE, "A")
# Test vectors generated with OpenSSL using the key derived from PASSPHRASE.
KNOWN_CIPHERTEXTS = {
    "": "QR1uTUa57gwiIukk5wWnig==",
    "BUILDING": "YUTDOX8awEqPKLTP2oUCgQ==",
    "HOUSEHOLD": "dZn4b1Hqd9h/i/eHfRhk1Q==",
}


def evaluate_expression(spark, texts, expression):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [value for (value,) in collect_rows(df.selectExpr(f"{expression} AS value"))]


def test_known_ciphertexts(spark):
    assert evaluate_expression(
        spark, KNOWN_CIPHERTEXTS, CIPHER.encrypted("text")
    ) == list(KNOWN_CIPHERTEXTS.values())
    assert [encrypt(plaintext, PASSPHRASE) for plaintext in KNOWN_CIPHERTEXTS] == list(
        KNOWN_CIPHERTEXTS.values()
    )


@pytest.mark.parametrize("mode", ["ECB", "GCM"])
def test_encrypt_decrypt_round_trip(spark, mode):
    cipher = FieldCipher(PASSPHRASE, "A", mode)
    plaintexts = [None, "", " padded ", "sixteen chars ok", "名字！\n" * 5000]
    ciphertexts = evaluate_expression(spark, plaintexts, cipher.encrypted("text"))
    assert not any("\n" in ciphertext for ciphertext in ciphertexts[1:])
    assert (
        evaluate_expression(spark, ciphertexts, cipher.decrypted("text")) == plaintexts
    )


def test_decryption_failure_returns_null(spark):
    ciphertext = KNOWN_CIPHERTEXTS["BUILDING"]
    corrupted = [
        "plain",
        ciphertext[:-4],
        ciphertext[:-2],
        f"{ciphertext}\n",
        f" {ciphertext}",
    ]
    wrong_key_ciphertexts = [
        encrypt(str(number), "another-key-here") for number in range(2000)
    ]
    assert set(
        evaluate_expression(
            spark, corrupted + wrong_key_ciphertexts, CIPHER.decrypted("text")
        )
    ) == {None}


@pytest.mark.parametrize(
    "arguments", [("too short", "A"), (PASSPHRASE, " ; "), (PASSPHRASE, "A", "ROT13")]
)
def test_rejects_invalid_settings(arguments):
    with pytest.raises(ValueError):
        FieldCipher(*arguments)


def test_repr_omits_passphrase():
    assert PASSPHRASE not in repr(CIPHER)
