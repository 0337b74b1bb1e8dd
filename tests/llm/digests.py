"""Digests that the text jobs return, computed in plain Python."""

import hashlib


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
