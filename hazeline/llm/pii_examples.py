"""Synthetic training data for the PII tagger, for use with unannotated corpora.

Each text contains fake names, account numbers and secrets that appear once with a context cue and
elsewhere without one, mixed with similar-looking negatives that never have a cue. Only the skip
edges can distinguish the uncued mentions from the negatives.
"""

import random
import string

from hazeline.llm.pii_mentions import CUES
from hazeline.llm.pii_patterns import Span

# `*` marks the PII value. Each placeholder takes a cue of that class; `{word}` is a random word.
_PII_TEMPLATES = {
    "name": (
        "{Title}. *",
        "{Title} *",
        "{Greeting} *,",
        "{Greeting} {Title}. *,",
        "{Closing},\n*\n",
        "{Person}: *",
        "{word} {person} {link} *",
    ),
    "account": (
        "{Account}: *",
        "{account} *",
        "{account} {link} *",
        "{Account} {link}: *",
    ),
    "secret": ('{secret} = "*"', "{Secret}: *", "{secret}=*", "{secret} {link} *"),
}
_NEGATIVE_TEMPLATES = (
    "{secret} {word}",
    "{secret} {link} {word}",
    "{secret}. {Word}",
    "{account}. {Word}",
    "{person}. {Word}",
    "{person} {link} {word}",
    "{closing}. {Word}",
    "{greeting}. {Word}",
    "{link} {Word}",
    "{link}. {Word}",
    "{word}@{word}.example",
)


def generate_synthetic_examples(
    count: int = 300, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate texts with their PII spans. The output is deterministic for a given seed."""
    generator = _ExampleGenerator(seed)
    return [generator.example() for _ in range(count)]


class _ExampleGenerator(random.Random):
    def example(self) -> tuple[str, list[Span]]:
        phrases = [(self.choice(_NEGATIVE_TEMPLATES) + "*", None, "") for _ in range(4)]
        for kind in self.sample(["name", *_PII_TEMPLATES], 2):
            value = self.value(kind)
            phrases.append((self.choice(_PII_TEMPLATES[kind]), kind, value))
            if "-" not in value:
                phrases += self.mentions(kind, value, self.choice([0, 1, 2, 3, 5]))
        for kind in self.sample(
            ["name", "name", "heading", "figure", *_PII_TEMPLATES], 4
        ):
            phrases += self.mentions(
                None, self.value(kind), self.choice([1, 1, 1, 2, 3, 12])
            )
        kind = self.choice(list(_PII_TEMPLATES))
        distractors = " ".join(
            self.value(kind) for _ in range(self.choice([2, 2, 3, 8]))
        )
        phrases += [("*", None, distractors)] * self.choice([1, 1, 1, 6])
        self.shuffle(phrases)

        text, spans = "", []
        for template, kind, value in phrases:
            substitutions = {name: self.choice(cues) for name, cues in CUES.items()} | {
                "word": self.word()
            }
            substitutions |= {
                name.title(): word.title() for name, word in substitutions.items()
            }
            prefix, suffix = template.format(**substitutions).split("*")
            text += prefix
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            text += f"{value}{suffix}{self.choice('  ,.').strip()} {self.word()} {self.word()}"
            text += self.choice(
                [" ", " ", ". ", ".\n", ", ", f" {substitutions['link']} "]
            )
        return text, spans

    def mentions(self, kind: str | None, value: str, count: int) -> list[tuple]:
        return [("*", kind, self.choice([value, *value.split()])) for _ in range(count)]

    def value(self, kind: str) -> str:
        match kind:
            case "name":
                return " ".join(
                    self.word().title() for _ in range(self.choice([1, 2, 2, 2, 3]))
                )
            case "heading":
                convert_case = self.choice([str.upper, str.title])
                return convert_case(
                    " ".join(self.word() for _ in range(self.randint(1, 6)))
                )
            case "figure":
                groups = (str(self.randrange(3000)) for _ in range(self.randint(1, 4)))
                return self.choice(".- ").join(groups)
            case "account":
                digits = "".join(self.choices(string.digits, k=self.randint(8, 18)))
                hyphenated = f"{digits[:3]}-{digits[3:5]}-{digits[5:9]}"
                return self.choice(
                    [digits, hyphenated, self.word()[:2].upper() + digits]
                )
            case _:
                letters = self.choices(
                    string.ascii_letters, k=self.choice([8, 12, 31, 39])
                )
                return "".join(letters) + self.choice(string.digits)

    def word(self) -> str:
        return "".join(self.choices(string.ascii_lowercase, k=self.randint(4, 8)))
