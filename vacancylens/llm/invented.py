"""Generate random words and codes for the detectors' synthetic seed examples."""

import random
import string

# Frequent English, German, French and Spanish words.
FUNCTION_WORDS = """
    a and are as at be by for from in is it of on or that the this to was with
    das der die ein ist mit und von de des du est et la le les pour un el en los no para por que se y
""".split()


class SyntheticTextGenerator(random.Random):
    """Seeded random generator of synthetic text."""

    def pick(self, *options: str) -> str:
        return self.choice(options)

    def code(
        self, alphabet: str, min_length: int, max_length: int | None = None
    ) -> str:
        return "".join(
            self.choices(alphabet, k=self.randint(min_length, max_length or min_length))
        )

    def digits(self, min_length: int, max_length: int | None = None) -> str:
        return self.code(string.digits, min_length, max_length)

    def hex(self, min_length: int, max_length: int | None = None) -> str:
        return self.code("0123456789abcdef", min_length, max_length)

    def fill(self, *templates: str) -> str:
        """Pick a random template and replace each ``#`` with a random digit."""
        return "".join(
            self.digits(1) if char == "#" else char for char in self.choice(templates)
        )

    def word(self) -> str:
        return "".join(
            self.choice("bcdfghklmnprstvw") + self.choice("aeiou")
            for _ in range(self.randint(1, 4))
        )

    def prose(self, min_words: int, max_words: int) -> str:
        """Generate filler text, avoiding consecutive capitalized words because they would look like a name."""
        words = []
        for _ in range(self.randint(min_words, max_words)):
            word = self.choice(FUNCTION_WORDS) if self.random() < 0.5 else self.word()
            prev_capitalized = (
                bool(words) and words[-1].istitle() and words[-1].isalpha()
            )
            word = self.choices(
                [word, word.title(), word.upper()],
                [16, 0 if prev_capitalized else 3, 1],
            )[0]
            words.append(
                word
                + self.choices(
                    ["", ",", ".", ".\n", ":", "!", " |"], [30, 3, 3, 1, 1, 1, 1]
                )[0]
            )
        return " ".join(words)
