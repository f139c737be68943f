"""Regex rules for detecting secrets in text."""

import hashlib
import re
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class Rule:
    """A regex that behaves the same in Python and RE2. A match is valid if `group` has at least `min_length` characters.

    RE2 filters out non-matching texts in linear time, then Python locates the match spans in the rest.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule is edited, triggering a rescan."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and exclusive end, in code points, of each valid leftmost non-overlapping match."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        ]


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Credentials identified by their published formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----[A-Za-z0-9+/=\r\n]*",
    ),
    Rule(
        "service_token",
        r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|[rs]k_live_[A-Za-z0-9]{16,})",
    ),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{10,500}\.eyJ[A-Za-z0-9_.-]{20,}"),
    Rule("url_password", r"://[^\x00-\x20/:@]+:[^\x00-\x20/@]{3,}@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES
