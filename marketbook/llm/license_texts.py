"""Training data and reference templates for the licence classifier: public licence names, notices and wording."""

import random
from typing import NamedTuple

UNKNOWN, PROPRIETARY = "unknown", "proprietary"

# Label for "All rights reserved". It implies proprietary only when no licence accompanies it.
RESERVED = "reserved"


class LicenseFamily(NamedTuple):
    """The common names of a licence family, and sentences from its standard notices."""

    names: tuple[str, ...]
    notices: tuple[str, ...] = ()


_GNU_NOTICE = "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License"

FAMILIES = {
    "mit": LicenseFamily(
        ("MIT License", "Expat License", "License: MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software",
        ),
    ),
    "apache": LicenseFamily(
        (
            "Apache License, Version 2.0",
            "Apache License",
            "Apache 2.0 license",
            "Apache Software License",
        ),
        (
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements",
        ),
    ),
    "bsd": LicenseFamily(
        (
            "BSD License",
            "BSD 3-Clause License",
            "BSD 2-Clause License",
            "BSD-style license",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer",
        ),
    ),
    "mpl": LicenseFamily(
        ("Mozilla Public License", "Mozilla Public License 2.0", "MPL 2.0 license"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ),
    ),
    "gpl": LicenseFamily(
        (
            "GNU General Public License",
            "GNU General Public License, version 2",
            "GNU General Public License, version 3",
            "GNU GPL",
            "GPLv2",
            "GPLv3",
            "GPL-3.0-or-later",
        ),
        (_GNU_NOTICE.format("General"),),
    ),
    "lgpl": LicenseFamily(
        (
            "GNU Lesser General Public License",
            "GNU Lesser General Public License, version 3",
            "GNU Library General Public License",
            "GNU LGPL",
            "LGPLv3",
            "LGPL-2.1-or-later",
        ),
        (_GNU_NOTICE.format("Lesser General"),),
    ),
    "agpl": LicenseFamily(
        (
            "GNU Affero General Public License",
            "GNU Affero General Public License, version 3",
            "GNU AGPL",
            "AGPLv3",
            "AGPL-3.0-or-later",
        ),
        (_GNU_NOTICE.format("Affero General"),),
    ),
    "cc-by": LicenseFamily(
        (
            "CC BY 4.0",
            "CC BY 3.0",
            "CC-BY license",
            "Creative Commons Attribution 4.0 International License",
            "Creative Commons Attribution License",
        )
    ),
    "cc-by-sa": LicenseFamily(
        (
            "CC BY-SA",
            "CC BY-SA 4.0",
            "CC BY-SA 3.0",
            "Creative Commons Attribution-ShareAlike 4.0 International License",
            "Creative Commons Attribution-ShareAlike",
        )
    ),
    "cc-by-nc": LicenseFamily(
        (
            "CC BY-NC",
            "CC BY-NC 4.0",
            "CC BY-NC-SA 4.0",
            "CC BY-NC-ND 3.0",
            "Creative Commons Attribution-NonCommercial 4.0 International License",
            "Creative Commons Attribution-NonCommercial",
        )
    ),
    "cc-by-nd": LicenseFamily(
        (
            "CC BY-ND",
            "CC BY-ND 4.0",
            "Creative Commons Attribution-NoDerivatives 4.0 International License",
            "Creative Commons Attribution-NoDerivs",
        )
    ),
    "public-domain": LicenseFamily(
        ("CC0", "CC0 1.0 Universal", "Creative Commons Zero", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain",
            "has been dedicated to the public domain",
        ),
    ),
    RESERVED: LicenseFamily((), ("All rights reserved",)),
    PROPRIETARY: LicenseFamily(
        (),
        (
            "No part of this publication may be reproduced without the prior written permission of the publisher",
            "Unauthorized copying or redistribution of this file is strictly prohibited",
        ),
    ),
}

# Lowercase substrings suggesting that a paragraph mentions a licence, even one that matches no template.
CUES = (
    "licen",
    "rights",
    "permission",
    "redistribut",
    "public domain",
    "commons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
)

_OTHER_LICENCES = (
    "Academic Free License",
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Business Source License",
    "Common Development and Distribution License",
    "Eclipse Public License, version 2.0",
    "European Union Public License",
    "LaTeX Project Public License, version 3",
    "Open Database License",
    "Open Font License",
    "Open Government License 3.0",
    "zlib License",
)

_GRANT_TEMPLATES = (
    "{}",
    "{}.",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This project is distributed under the terms of the {}.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "The data is published under a {} unless otherwise noted.",
    "You may share this file according to the {}.",
)

_DUAL_LICENSE_TEMPLATES = (
    "Licensed under the {} or the {}.",
    "Parts are under the {}, the rest under the {}.",
    "{} and {}",
)

# Held out for calibration, so that probabilities generalise to sentences not seen in training.
_HELD_OUT_GRANT_TEMPLATES = (
    "Contributions here come with a {}, as always.",
    "Reuse terms: {}",
    "We have chosen to offer our library subject to the {}.",
    "({}; see COPYING)",
)
_HELD_OUT_DUAL_LICENSE_TEMPLATES = ("Take your pick: either {}, or else {}.",)

# Synthetic hard negatives: sentences that use licensing vocabulary but grant no licence.
_NEGATIVE_EXAMPLES = (
    "Renew your driving license before it expires.",
    "The restaurant lost its license to sell wine last year.",
    "All human rights deserve protection under the law.",
    "All seats in the front row are reserved for the rights committee.",
    "You need permission from the owner to park here.",
    "Permission denied while opening the source file.",
    "The bill passed the House of Commons in its second version.",
    "A student at MIT applied for a pilot license.",
    "The Apache helicopter is built under license in two countries.",
    "The general public may apply for a fishing license free of charge.",
    "Taxes serve the redistribution of income.",
    "The club sold the television rights for three seasons.",
    "The facts have long been in the public domain of debate.",
    "A licensed electrician must do this work.",
    "Enter your license key to activate the software.",
    "The creative team met in the commons at noon.",
    "Workers fought for their rights under the old government.",
    "The school needs written permission from a parent.",
    "The license plate was covered in mud.",
    "She is licensed to practise law in this state.",
    "The committee may redistribute the seats after the election.",
    "This file has no write permission.",
    "Voting rights are reserved for members.",
    "The bar operates under a temporary liquor license.",
)

_FILLER = (
    "",
    "",
    "Copyright (c) 2019 The Authors.",
    "Thanks to all who contributed to this work.",
    "See the documentation for details.",
    "It was last updated in the spring, and is provided as is.",
    "The photo shows a view of the harbour from the north.",
    "This is the end of the page that you are on.",
)


def templates() -> dict[str, list[str]]:
    """Return the reference names and notices used to confirm each licence family."""
    return {name: [*family.names, *family.notices] for name, family in FAMILIES.items()}


def generate_seed_examples() -> list[dict]:
    """Generate deterministic synthetic paragraphs from the texts above, labelled with the `families` they mention.

    Examples marked `held_out` are for calibration. Their sentences and unknown licences appear in no training example.
    """
    rng, examples = random.Random(0), []

    def add_example(sentence: str, held_out: bool, *families: str) -> None:
        prefix = rng.choice(_FILLER)
        if rng.random() < 0.1:
            prefix = f"{prefix} All rights reserved."
            families = (*families, RESERVED)
        paragraph = f"{prefix} {sentence} {rng.choice(_FILLER)}".strip()
        examples.append(
            {
                "paragraph": paragraph,
                "families": sorted(set(families)),
                "held_out": held_out,
            }
        )

    known_licenses = [
        (family, name) for family, (names, _) in FAMILIES.items() for name in names
    ]
    for held_out, grant_templates, dual_templates in (
        (False, _GRANT_TEMPLATES, _DUAL_LICENSE_TEMPLATES),
        (True, _HELD_OUT_GRANT_TEMPLATES, _HELD_OUT_DUAL_LICENSE_TEMPLATES),
    ):
        unknown_licenses = [
            (UNKNOWN, name)
            for i, name in enumerate(_OTHER_LICENCES)
            if (i % 4 == 0) == held_out
        ]
        for family, name in known_licenses + unknown_licenses:
            for template in grant_templates:
                add_example(template.format(name), held_out, family)
            for dual_template, (other_family, other_name) in zip(
                dual_templates, rng.sample(known_licenses, len(dual_templates))
            ):
                add_example(
                    dual_template.format(name, other_name),
                    held_out,
                    family,
                    other_family,
                )
        # Random single-use names train the classifier to label any other licence as unknown.
        for template in grant_templates * 12:
            name = "".join(rng.choices("bdklmnprstaeiou", k=8)) + rng.choice(
                ["", " Public", " Source", " Free"]
            )
            add_example(
                template.format(
                    f"{name} License{rng.choice(['', ' 1.1', ', Version 3'])}"
                ),
                held_out,
                UNKNOWN,
            )
    for family, (_, notices) in FAMILIES.items():
        for words in map(str.split, notices * len(_GRANT_TEMPLATES)):
            add_example(
                " ".join(
                    word for word in words if len(words) < 22 or rng.random() > 0.05
                ),
                False,
                family,
            )
    # A full licence name on its own is a positive example, but a single word from a longer name is a negative.
    examples += [
        {"paragraph": name, "families": [family], "held_out": False}
        for family, name in known_licenses * 3
    ]
    for word in sorted(
        {word for _, name in known_licenses for word in name.split()}
        - {name for _, name in known_licenses}
    ):
        add_example(word, False)
    for sentence in _NEGATIVE_EXAMPLES * 5:
        add_example(sentence, sentence in _NEGATIVE_EXAMPLES[::5])
    # Add empty negatives, since most paragraphs in a corpus contain none of these n-grams and mention no licence.
    examples += [{"paragraph": "", "families": [], "held_out": False}] * (
        len(examples) // 2
    )
    return examples
