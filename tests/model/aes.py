"""Reference AES-128 (FIPS 197) in ECB mode, to keep expected ciphertexts independent of Spark."""

import base64
import hashlib
import re
from functools import cache


def _gf_multiply(a, b):
    product = 0
    while b:
        product ^= a * (b & 1)
        a, b = (a << 1) ^ (0x11B * (a >> 7)), b >> 1
    return product


def _sub_byte(byte):
    inverse = next(
        (candidate for candidate in range(256) if _gf_multiply(byte, candidate) == 1), 0
    )
    product = inverse ^ inverse << 1 ^ inverse << 2 ^ inverse << 3 ^ inverse << 4
    return (product ^ product >> 8 ^ 0x63) & 0xFF


_SBOX = [_sub_byte(byte) for byte in range(256)]
_INV_SBOX = [_SBOX.index(byte) for byte in range(256)]
_GF_PRODUCTS = {
    f: [_gf_multiply(byte, f) for byte in range(256)] for f in (1, 2, 3, 9, 11, 13, 14)
}


def _xor(left, right):
    return [a ^ b for a, b in zip(left, right)]


def _mix_columns(state, coefficients):
    a, b, c, d = (_GF_PRODUCTS[coefficient] for coefficient in coefficients)
    columns = (state[start : start + 4] * 2 for start in range(0, 16, 4))
    return [
        a[v[i]] ^ b[v[i + 1]] ^ c[v[i + 2]] ^ d[v[i + 3]]
        for v in columns
        for i in range(4)
    ]


@cache
def _expand_key(passphrase):
    key, round_constant = (
        list(hashlib.sha1(hashlib.sha1(passphrase.encode()).digest()).digest()[:16]),
        1,
    )
    while len(key) < 176:
        word = key[-4:]
        if len(key) % 16 == 0:
            word = _xor(
                [_SBOX[byte] for byte in word[1:] + word[:1]], [round_constant, 0, 0, 0]
            )
            round_constant = _gf_multiply(round_constant, 2)
        key += _xor(key[-16:-12], word)
    return [key[start : start + 16] for start in range(0, 176, 16)]


def _encrypt_block(block, keys):
    state = _xor(block, keys[0])
    for round_index in range(1, 11):
        state = [_SBOX[state[5 * i % 16]] for i in range(16)]
        state = _xor(
            _mix_columns(state, (2, 3, 1, 1)) if round_index < 10 else state,
            keys[round_index],
        )
    return bytes(state)


def _decrypt_block(block, keys):
    state = _xor(block, keys[10])
    for round_index in reversed(range(10)):
        state = _xor(
            [_INV_SBOX[state[13 * i % 16]] for i in range(16)], keys[round_index]
        )
        state = _mix_columns(state, (14, 11, 13, 9)) if round_index else state
    return bytes(state)


def _apply_ecb(block_fn, data, passphrase):
    keys = _expand_key(passphrase)
    return b"".join(
        block_fn(data[start : start + 16], keys) for start in range(0, len(data), 16)
    )


def from_base64(text):
    match = re.fullmatch(
        r"([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", text
    )
    return base64.b64decode(text) if match else None


@cache
def encrypt(text, passphrase):
    if text is None:
        return None
    data = text.encode()
    padding = 16 - len(data) % 16
    padded = data + bytes([padding] * padding)
    return base64.b64encode(_apply_ecb(_encrypt_block, padded, passphrase)).decode()


@cache
def decrypt(text, passphrase):
    if not text:
        return text
    ciphertext = from_base64(text)
    if not ciphertext or len(ciphertext) % 16:
        return None
    data = _apply_ecb(_decrypt_block, ciphertext, passphrase)
    padding = data[-1]
    if not 1 <= padding <= 16 or not data.endswith(bytes([padding] * padding)):
        return None
    try:
        return data[:-padding].decode()
    except UnicodeDecodeError:
        return None
