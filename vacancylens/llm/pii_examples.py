"""Labelled sentences for bootstrapping a PII model until real annotations are available. All data is synthetic."""

from string import ascii_uppercase
from textwrap import wrap

from vacancylens.llm.invented import SyntheticTextGenerator
from vacancylens.llm.pii_segments import COMMON_WORDS, GIVEN_NAMES, TITLES, luhn_sum

Span = tuple[str, int, int]
Example = tuple[str, list[Span]]


def generate_synthetic_examples(count: int, seed: int = 0) -> list[Example]:
    """Generate sentences with ``(kind, start, end)`` spans, mixing in non-PII numbers and names as hard negatives."""
    invent = SyntheticTextGenerator(seed)
    examples = []
    for _ in range(count):
        text = invent.prose(0, invent.choice([3, 3, 3, 14]))
        spans = []
        for _ in range(invent.choice([1, 1, 2])):
            kind = (
                invent.choice([*_ENTITY_GENERATORS, "person", "address"])
                if invent.random() < 0.6
                else None
            )
            context, value = (
                _ENTITY_GENERATORS[kind](invent)
                if kind
                else ("", _fake_hard_negative(invent))
            )
            opening, closing = invent.choices(
                [("", ""), ("", ","), ("", "."), "()", "<>", '""'], [9, 3, 4, 1, 1, 1]
            )[0]
            text = f"{text} {context}{opening}".lstrip()
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            text += f"{value}{closing} {invent.prose(1, 3).lower()}"
        examples.append(
            (
                text if invent.random() < 0.9 or not spans else text[: spans[-1][2]],
                spans,
            )
        )
    return examples


def _fake_email(invent: SyntheticTextGenerator) -> tuple[str, str]:
    local_part = invent.word() + invent.pick(
        "", invent.digits(2), f".{invent.word()}", f"_{invent.digits(2)}"
    )
    domain = [invent.word() for _ in range(invent.randint(1, 2))] + [
        invent.pick("com", "org", "net", "de", "fr")
    ]
    at, dot = invent.choice(
        [("@", "."), ("@", "."), (" [at] ", " [dot] "), ("(at)", "."), (" (at) ", ".")]
    )
    return invent.pick("", "", "mail ", "contact: "), local_part + at + dot.join(domain)


def _fake_ip(invent: SyntheticTextGenerator) -> tuple[str, str]:
    ipv4 = ".".join(
        str(invent.randint(0, invent.choice([9, 255, 255]))) for _ in range(4)
    )
    return invent.pick("", "", "host ", "from "), invent.pick(
        ipv4, ":".join(invent.hex(1, 4) for _ in range(8))
    )


def _fake_card(invent: SyntheticTextGenerator) -> tuple[str, str]:
    payload = invent.fill(
        "4##############",
        "5### #### #### ###",
        "4###-####-####-###",
        "37############",
        "34## ###### ####",
    )
    check_digit = -luhn_sum("".join(filter(str.isdigit, payload)) + "0") % 10
    return invent.pick("", "", "card ", "pay with "), f"{payload}{check_digit}"


def _fake_phone(invent: SyntheticTextGenerator) -> tuple[str, str]:
    context = invent.pick("call ", "Call me at ", "phone: ", "Tel. ", "fax ", "mobile ")
    if invent.random() < 0.25:
        return context, invent.fill(
            "##########", "0## #######", "0### ######", "### ### ###"
        )
    number = invent.fill(
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "+1 (###) ###-####",
        "+49 ## #######",
        "0# ## ## ## ##",
    )
    return invent.pick("", context), number


def _fake_ssn(invent: SyntheticTextGenerator) -> tuple[str, str]:
    return invent.pick("", "SSN ", "ssn: ", "social security number "), invent.fill(
        "###-##-####"
    )


def _fake_iban(invent: SyntheticTextGenerator) -> tuple[str, str]:
    country = invent.code(ascii_uppercase, 2)
    bank = invent.pick(invent.code(ascii_uppercase, 4), invent.digits(4))
    number = (
        country
        + invent.digits(2)
        + bank
        + invent.digits(invent.choice([8, 10, 12, 13, 14, 14, 16, 19]))
    )
    return invent.pick("", "IBAN ", "account: "), invent.pick(
        number, " ".join(wrap(number, 4))
    )


def _fake_birth_date(invent: SyntheticTextGenerator) -> tuple[str, str]:
    return invent.pick(
        "born ", "born on ", "DOB: ", "date of birth: ", "geboren am "
    ), _fake_date(invent)


def _fake_address(invent: SyntheticTextGenerator) -> tuple[str, str]:
    name = _capitalised(invent, 1, 1)
    number = invent.digits(1, 3)
    town = _capitalised(invent, 1, 1)
    street_type = invent.pick("Street", "Avenue", "Road", "Lane", "Drive")
    english = f"{invent.digits(1, 4)} {_capitalised(invent, 1, 2)} {street_type}"
    continental = invent.pick(
        f"{name}{invent.pick('straße', 'strasse', 'weg', 'platz', 'gasse', 'allee')} {number}",
        f"{name}{invent.pick('straße', 'er Straße', 'str.')} {number}",
        f"{number} {invent.pick('rue', 'avenue', 'boulevard')} {invent.pick('', 'de ', 'de la ')}{name}",
        f"{invent.pick('Calle', 'Avenida', 'Via')} {name} {number}",
    )
    with_town = f"{continental}, {invent.digits(4, 5)} {town}"
    return invent.pick("", "", "lives at ", "address: "), invent.pick(
        english, continental, with_town
    )


def _fake_person(invent: SyntheticTextGenerator) -> tuple[str, str]:
    prefix = invent.choices(
        ["", "Mc", "O'", "van ", f"{_capitalised(invent, 1, 1)}-"], [16, 1, 1, 1, 1]
    )[0]
    surname = prefix + _capitalised(invent, 1, 1)
    given_name = invent.pick(
        invent.choice(GIVEN_NAMES),
        _capitalised(invent, 1, 1),
        _capitalised(invent, 1, 1),
    )
    title = invent.choice(TITLES) + invent.pick(" ", ". ")
    context = invent.pick("my name is ", "Name: ", "Dear ", "signed by ")
    partial_names = [(title, surname), (context, given_name)]
    return invent.choice(
        [
            *partial_names,
            *(
                (lead_in, f"{given_name} {surname}")
                for lead_in in ("", "", "", title, context)
            ),
        ]
    )


def _fake_date(invent: SyntheticTextGenerator) -> str:
    return invent.fill(
        "19##-0#-1#", "20##-1#-2#", "1#.0#.19##", "0#/2#/20##", "#/#/19##"
    )


def _capitalised(invent: SyntheticTextGenerator, min_words: int, max_words: int) -> str:
    return " ".join(
        invent.word().title() for _ in range(invent.randint(min_words, max_words))
    )


def _fake_hard_negative(invent: SyntheticTextGenerator) -> str:
    card_like_number = invent.digits(15, 16)
    invalid_octet = str(invent.randint(256, 10 ** invent.choice([3, 5, 30])))
    name_like_words = [
        invent.choice(COMMON_WORDS),
        invent.pick(invent.choice(COMMON_WORDS), _capitalised(invent, 1, 1)),
    ]
    return invent.pick(
        _fake_date(invent),
        f"{invent.pick('released on', 'updated', 'date:', 'since', 'am')} {_fake_date(invent)}",
        invent.fill(
            "version #.#",
            "v#.##.#",
            "#.#.#",
            "$###.##",
            "#,###,###",
            "##%",
            "##:##:##",
            "19##-20##",
        ),
        invent.fill(
            "ISBN 978-#-###-#####-#",
            "order ##########",
            "pages ###-###",
            "3##.9##.#.7##",
            "## ## ## ##",
        ),
        invent.digits(1, 12),
        ".".join(
            invent.sample([invalid_octet, *(invent.digits(1, 2) for _ in range(3))], 4)
        ),
        card_like_number if luhn_sum(card_like_number) % 10 else invent.digits(4),
        invent.hex(7, 40),
        f"{invent.digits(1, 3)} {_capitalised(invent, 1, 1)}",
        " ".join(name_like_words),
        " ".join(reversed(name_like_words)),
        _capitalised(invent, 4, 7),
        invent.prose(4, 7).title(),
        " ".join([invent.prose(1, 1).title()] * invent.randint(2, 6)),
        f"@{invent.word()}",
    )


_ENTITY_GENERATORS = {
    "email": _fake_email,
    "ip": _fake_ip,
    "card": _fake_card,
    "phone": _fake_phone,
    "address": _fake_address,
    "birth_date": _fake_birth_date,
    "iban": _fake_iban,
    "person": _fake_person,
    "ssn": _fake_ssn,
}
