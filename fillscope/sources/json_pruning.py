"""Prune JSON text to the required fields, regardless of the depth or size of the rest."""

import json
import re

# A dict of the object keys to keep, a list holding the element shape, or None for a scalar.
Shape = dict | list | None
# Dicts and lists that mirror the shape, with raw JSON text at the leaves.
PrunedJson = dict | list | str

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_TOKEN = re.compile(
    rf"[ \t\r\n]*+([\[\]{{}},:]|{_STRING}|{_NUMBER}|true|false|null|\Z)"
)
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_END_OF_INPUT = ""


def prune(text: str, shape: Shape) -> PrunedJson:
    """Extract the fields in ``shape``. Raise ``ValueError`` unless ``text`` is a single JSON value.

    For duplicate keys, the last value is kept. An object or array found where the shape expects a
    scalar is encoded as a JSON string. An object in place of an array, or vice versa, is emptied.
    """
    parser = _PruningParser(text)
    value = parser.value(parser.token(), shape)
    parser.expect(parser.token() == _END_OF_INPUT)
    return value


def as_json(value: PrunedJson) -> str:
    """Serialize a pruned value back to JSON text."""
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{json.dumps(key)}:{as_json(value[key])}" for key in value)
            + "}"
        )
    return (
        "[" + ",".join(map(as_json, value)) + "]" if isinstance(value, list) else value
    )


class _PruningParser:
    """JSON parser that recurses only as deep as the shape and uses a stack for deeper nesting."""

    def __init__(self, text: str):
        self._text, self._position = text, 0

    def token(self) -> str:
        match = _TOKEN.match(self._text, self._position)
        self.expect(match is not None)
        self._position = match.end()
        return match[1]

    def expect(self, condition: bool) -> None:
        if not condition:
            raise ValueError(f"Not JSON at character {self._position}")

    def value(self, token: str, shape: Shape) -> PrunedJson:
        """Parse and prune the value that starts with ``token``."""
        if token == "{" and isinstance(shape, dict):
            return self._object(shape)
        if token == "[" and isinstance(shape, list):
            elements = []
            while entry := self._entry("[", is_first=not elements):
                elements.append(self.value(entry[1], shape[0]))
            return elements
        start = self._position - len(token)
        self._skip(token)
        if token not in _CLOSING_BRACKETS:
            return token
        return (
            token + _CLOSING_BRACKETS[token]
            if shape
            else json.dumps(self._text[start : self._position])
        )

    def _object(self, shape: dict) -> dict:
        fields, is_first = {}, True
        while entry := self._entry("{", is_first):
            key, is_first = json.loads(entry[0]), False
            if key in shape:
                fields[key] = self.value(entry[1], shape[key])
            else:
                self._skip(entry[1])
        return fields

    def _skip(self, token: str) -> None:
        """Validate and skip the value that starts with ``token``."""
        brackets = []
        while True:
            self.expect(token not in ("}", "]", ",", ":", _END_OF_INPUT))
            if just_opened := token in _CLOSING_BRACKETS:
                brackets.append(token)
            while brackets and not (entry := self._entry(brackets[-1], just_opened)):
                brackets.pop()
                just_opened = False
            if not brackets:
                return
            token = entry[1]

    def _entry(self, bracket: str, is_first: bool) -> tuple[str | None, str] | None:
        """Return the next entry's key and first value token, or None at the closing bracket."""
        token = self.token()
        if token == _CLOSING_BRACKETS[bracket]:
            return None
        if not is_first:
            self.expect(token == ",")
            token = self.token()
        if bracket == "[":
            return None, token
        self.expect(token.startswith('"') and self.token() == ":")
        return token, self.token()
