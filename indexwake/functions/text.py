"""Canonical forms of tickers, event types and actions."""

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Other spellings of the two actions.
ACTION_ALIASES = {"addition": "add", "delete": "del", "deletion": "del", "drop": "del"}


def byte_at(text: str, position: int) -> str:
    """One byte of a text, counted from 1 or from -1. Much faster than taking a character."""
    return f"substr(binary({text}), {position}, 1)"


def trim_whitespace(text: str) -> str:
    """``text`` without leading and trailing Unicode white space; ``trim`` only removes spaces.

    Nearly all values start and end with a visible ASCII character and skip the slow general case.
    """
    last = byte_at(text, -1)
    is_bare = f"{text} >= '!' AND {text} < '~' AND {last} >= binary('!') AND {last} <= binary('~')"
    return f"IF({is_bare}, {text}, btrim({text}, '{WHITE_SPACE}'))"


def clean_symbol(value: str) -> str:
    """A ticker as trimmed, upper-case text. Null stays null."""
    return f"upper({trim_whitespace(f'string({value})')})"


def clean_category(value: str) -> str:
    """A category as trimmed, lower-case text. Null becomes the empty text."""
    return f"coalesce(lower({trim_whitespace(f'string({value})')}), '')"


def clean_action(value: str) -> str:
    """An action as a category, with aliases resolved to ``add`` and ``del``."""
    action = clean_category(value)
    aliases = ", ".join(
        f"'{alias}', '{name}'" for alias, name in ACTION_ALIASES.items()
    )
    return f"coalesce(try_element_at(map({aliases}), {action}), {action})"
