"""Odd texts, made up for the tests."""

ODD_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "one",
    " leading and trailing ",
    "two  spaces   three spaces",
    "line\n  indented\n\n\nend\n",
    "tab\t and　wide space   here",
    "it's we'll I'd 's ' s",
    "<|endoftext|> control </s> string",
    "é à ü ñ 中文 без пробелов 😀😀 ١٢٣",
    "...!!! ???,,, 12345 3.14 a1b2",
    "x" * 30_000,
    "word " * 6_000,
]
