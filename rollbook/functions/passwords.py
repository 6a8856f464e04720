"""Password hashing with bcrypt, which Spark has no built-in function for.

Executors need the `bcrypt` package or a libcrypt with bcrypt support (available on most Linux systems).
"""

import ctypes
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_COST = 10
# Minimum bcrypt cost, 64 times cheaper than the default. For trial runs only.
DEMO_COST = 4

_MAX_COST = 31
_MAX_KEY_BYTES = 72
_LIBCRYPT_STATE_BYTES = 32768


def is_hashable(password: Column) -> Column:
    """Return false if the password contains a NUL, at which bcrypt would silently truncate it."""
    return ~password.contains("\0")


def bcrypt_hash(password: Column, cost: int = DEFAULT_COST) -> Column:
    """Return a salted `$2a$` hash of the first 72 UTF-8 bytes, or null for a null or unhashable password.

    Nondeterministic: every evaluation generates new salts, so write the result once and read it back.
    """
    if not DEMO_COST <= cost <= _MAX_COST:
        raise ValueError(
            f"the bcrypt cost must be {DEMO_COST} to {_MAX_COST}, not {cost}"
        )

    @F.pandas_udf("string")
    def hash_keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hash_key = _make_hasher(cost)
        for keys in batches:
            yield pd.Series(
                [None if key is None else hash_key(bytes(key)) for key in keys],
                dtype=object,
            )

    key = F.when(
        is_hashable(password), F.substring(password.cast("binary"), 1, _MAX_KEY_BYTES)
    )
    return hash_keys.asNondeterministic()(key)


def _make_hasher(cost: int) -> Callable[[bytes], str]:
    try:
        import bcrypt
    except ImportError:
        return _make_libcrypt_hasher(cost)
    return lambda key: bcrypt.hashpw(key, bcrypt.gensalt(cost, prefix=b"2a")).decode(
        "ascii"
    )


def _make_libcrypt_hasher(cost: int) -> Callable[[bytes], str]:
    try:
        libcrypt = ctypes.CDLL("libcrypt.so.1")
        gensalt = libcrypt.crypt_gensalt_rn
        crypt = libcrypt.crypt_rn
    except (OSError, AttributeError) as error:
        raise RuntimeError(
            "hashing passwords needs the bcrypt package or libxcrypt"
        ) from error
    gensalt.restype = crypt.restype = ctypes.c_char_p
    salt_buffer = ctypes.create_string_buffer(64)
    state_buffer = ctypes.create_string_buffer(_LIBCRYPT_STATE_BYTES)

    def hash_key(key: bytes) -> str:
        # Passing None for the random bytes makes libcrypt get entropy from the operating system.
        salt = gensalt(
            b"$2a$", ctypes.c_ulong(cost), None, 0, salt_buffer, len(salt_buffer)
        )
        hashed = salt and crypt(key, salt, state_buffer, len(state_buffer))
        if not hashed:
            raise RuntimeError("this system's libcrypt does not support bcrypt")
        return hashed.decode("ascii")

    return hash_key
