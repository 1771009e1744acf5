"""Shell-style glob patterns as anchored regular expressions."""

from __future__ import annotations

import re


def glob_to_regex(pattern: str) -> str:
    """Translate a glob into an anchored Java regular expression.

    ``*`` is any run of characters, ``?`` one character, ``[...]`` one character of the
    set (``[!...]`` or ``[^...]`` negates it). Everything else is literal and matching
    is case-sensitive.
    """
    out = ["(?s)^"]
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[":
            j = pattern.find("]", i + 2 if i + 1 < len(pattern) and pattern[i + 1] in "!^" else i + 2)
            if j == -1:
                out.append(re.escape(ch))
            else:
                body = pattern[i + 1 : j]
                negate = body[:1] in ("!", "^")
                if negate:
                    body = body[1:]
                body = body.replace("\\", "\\\\").replace("[", "\\[").replace("&&", "\\&\\&")
                out.append("[" + ("^" if negate else "") + body + "]")
                i = j
        else:
            out.append("\\Q" + ch + "\\E" if not ch.isalnum() else ch)
        i += 1
    out.append("\\z")
    return "".join(out)
