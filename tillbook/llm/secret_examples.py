"""Synthetic labelled training examples for the secret tagger.

Real credentials cannot be collected for training, so random secrets and hard negatives are injected into
corpus excerpts and small config files. This also lets the tagger learn the corpus vocabulary.
"""

import re
from collections.abc import Sequence
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

Example = tuple[str, list[tuple[int, int]]]

# Template syntax: <a:8-12> expands to 8 to 12 characters of alphabet a, <word> to a word, and (x|y) to x or y.
ALPHABETS = {
    "a": ascii_letters + digits,
    "b": ascii_letters + digits + "+/",
    "c": ascii_uppercase + digits,
    "d": digits,
    "h": digits + "abcdef",
    "H": digits + "ABCDEF",
    "l": ascii_lowercase + digits,
    "p": ascii_letters + 2 * digits + "!#$%&*?",
    "u": ascii_letters + digits + "-_",
}
# Well-known credential formats that are recognizable without context.
STRUCTURED_SECRETS = (
    "(ghp|gho|ghs|npm|hf)_<a:34-36>",
    "github_pat_<a:22-22>_<a:59-59>",
    "glpat-<u:20-20>",
    "(xoxb|xoxp)-<d:10-13>-<d:10-13>-<a:24-32>",
    "(sk|rk)_(live|test)_<a:24-40>",
    "sk-<a:32-48>",
    "AIza<u:35-35>",
    "(AKIA|ASIA)<c:16-16>",
    "eyJ<u:17-33>.eyJ<u:20-60>.<u:43-43>",
    "<b:40-64>(|=|==)",
    "<a:28-48>",
    "(<h:32-64>|<H:32-64>)",
)
# Secrets that are only recognizable from their context.
GENERIC_SECRETS = (
    "<p:8-20>",
    "<a:10-24>",
    "<l:12-32>",
    "<Word><d:2-4>(|!)",
    "<Word><Word><d:1-4>",
)
SECRET_NAME = (
    "(|||db_|client_|access_|aws_|private_|auth_)"
    "(password|passwd|pwd|pass|passphrase|secret|secret_key|token|api_key|api-key|key|credential|auth)"
)
ASSIGNMENTS = (
    ("(=| = |: | := | => )", ""),
    ('(=| = |: |": )"', '"'),
    ("(=| = |: )'", "'"),
)
# (prefix, suffix) pairs for secrets that appear outside an assignment.
CONTEXT_CUES = (
    ("(Authorization: |)(Bearer|Basic) ", ""),
    ("(the|my|your|The) (password|passphrase|token|key|secret) is ", ""),
    ("--(password|token|api-key) ", ""),
    (
        "(postgres|mysql|mongodb|redis|amqp|https)://<word>:",
        "@<word>.example.com(|:<d:4-4>)(|/<word>)",
    ),
)
NON_SECRET_NAME = "(|||db_|user_|max_)(name|host|port|id|version|path|url|date|size|email|class|timeout|<word>)"
NON_SECRET_VALUES = (
    "<h:8-8>-<h:4-4>-<h:4-4>-<h:4-4>-<h:12-12>",
    "20<d:2-2>-<d:2-2>-<d:2-2>(|T<d:2-2>:<d:2-2>:<d:2-2>Z)",
    "(|v)<d:1-2>.<d:1-2>(|.<d:1-2>)",
    "<d:1-3>.<d:1-3>.<d:1-3>.<d:1-3>",
    "+<d:1-2> (<d:3-3>) <d:3-3>-<d:4-4>",
    "<d:1-19>",
    "(#<h:6-6>|0x<H:2-8>|<h:7-12>|<c:2-4>-<d:3-6>)",
    "<word>(|.<word>|.<d:1-4>)@<word>(|<d:1-2>).example.com",
    "(http|https)://<word>.example.org(|:<d:4-4>)/<word>/(<Word>_<Word>|<d:1-6>)(|.html|?page=<d:1-2>)",
    "/<word>/<word>/(<word>|<Word><Word>)(|_<d:1-8>).(txt|py|json)",
    "(<word>|<Word>)<Word>(|<Word>|<Word><Word>)(||64|V2)",
    "(<word>_<word>_<word>|<WORD>_<WORD>|<word>-<word>-<word>|<word><word><word>|<WORD><WORD><WORD>)",
    "(utf8|sha256|x86_64|base64|mp3|2nd|H2O|int32|COVID-19|<d:1-4>px)",
)
# Non-secret values that appear where a secret is expected.
PLACEHOLDER_VALUES = (
    "${<WORD>}",
    "$<WORD>",
    "(None|null|true|false|required|missing)",
    "[REDACTED]",
    "********",
)
# Fallback vocabulary for an empty corpus. Includes secret keywords so that they also appear in ordinary contexts.
COMMON_WORDS = (
    "the a of and to in is for with your user data value file server request account important configuration "
    "password token key secret pass basic bearer"
).split()


def generate_training_examples(
    excerpts: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Generate texts labelled with the spans of their injected secrets. `excerpts` should contain no secrets."""
    generator = _ExampleGenerator(
        Random(seed),
        [word for text in excerpts for word in text.split() if word.isalpha()],
    )
    prose = (excerpts[n % len(excerpts)] if excerpts else "" for n in range(count))
    return [
        generator.in_prose(text) if n % 4 else generator.settings_file()
        for n, text in enumerate(prose)
    ]


class _ExampleGenerator:
    """Builds examples from lists of strings that alternate between context and a (possibly empty) secret."""

    def __init__(self, rng: Random, words: Sequence[str]):
        self._random = rng
        self._words = [words or COMMON_WORDS, COMMON_WORDS]

    def in_prose(self, excerpt: str) -> Example:
        words = excerpt.split(" ")
        for _ in range(2 if excerpt else 12):
            words.insert(self._random.randint(0, len(words)), self._fill("<word>"))
        index = self._random.randint(0, len(words))
        prefix, secret, suffix = self._phrase()
        ending = suffix + self._fill("(|||.|,|;)")
        return _to_labelled_example(
            [
                " ".join([*words[:index], prefix]),
                secret,
                " ".join([ending, *words[index:]]),
            ]
        )

    def settings_file(self) -> Example:
        parts = [""]
        for _ in range(self._random.randint(1, 5)):
            prefix, secret, suffix = self._phrase()
            parts[-1:] = parts[-1] + prefix, secret, suffix + "\n"
        return _to_labelled_example(parts)

    def _phrase(self) -> tuple[str, str, str]:
        """Generate a random (prefix, secret, suffix) tuple. The secret is empty for negative examples."""
        choice = self._random.choice
        opening, closing = choice(ASSIGNMENTS)
        apply_case = choice([str.lower, str.lower, str.upper, str.title])
        secret_name = apply_case(self._fill(SECRET_NAME)) + opening
        non_secret_name = apply_case(self._fill(NON_SECRET_NAME)) + opening
        cue = choice(CONTEXT_CUES)
        secret = choice(choice([STRUCTURED_SECRETS, GENERIC_SECRETS]))
        templates = [
            ("", choice(STRUCTURED_SECRETS), ""),
            (
                choice([secret_name, non_secret_name]),
                choice(STRUCTURED_SECRETS),
                closing,
            ),
            (secret_name, secret, closing),
            (cue[0], secret, cue[1]),
            (choice(NON_SECRET_VALUES), "", ""),
            (choice(NON_SECRET_VALUES), "", ""),
            (non_secret_name + choice([*NON_SECRET_VALUES, "<word>"]), "", closing),
            (
                choice(
                    [
                        secret_name + choice(PLACEHOLDER_VALUES) + closing,
                        CONTEXT_CUES[1][0] + "<word>",
                    ]
                ),
                "",
                "",
            ),
        ]
        return tuple(map(self._fill, choice(templates)))

    def _fill(self, template: str) -> str:
        def sample_word(match: re.Match) -> str:
            apply_case = {"word": str.lower, "Word": str.title, "WORD": str.upper}[
                match[1]
            ]
            return apply_case(self._random.choice(self._random.choice(self._words)))

        def sample_chars(match: re.Match) -> str:
            length = self._random.randint(int(match[2]), int(match[3]))
            return "".join(self._random.choices(ALPHABETS[match[1]], k=length))

        template = re.sub(
            r"\(([^()]*\|[^()]*)\)",
            lambda match: self._random.choice(match[1].split("|")),
            template,
        )
        return re.sub(
            r"<(\w):(\d+)-(\d+)>",
            sample_chars,
            re.sub("<(word|Word|WORD)>", sample_word, template),
        )


def _to_labelled_example(parts: Sequence[str]) -> Example:
    text, spans = "", []
    for index, part in enumerate(parts):
        if index % 2 and part:
            spans.append((len(text), len(text) + len(part)))
        text += part
    return text, spans
