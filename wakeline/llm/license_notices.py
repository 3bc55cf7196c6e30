"""Templates for the short notices that declare a document's license."""

# Names used in notices for common licenses, keyed by SPDX identifier.
LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "EPL-2.0": ["the Eclipse Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "GFDL-1.3": ["the GNU Free Documentation License, version 1.3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
}

# Creative Commons license conditions and their valid combinations.
CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
CC_VARIANTS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]

# Phrases that precede the license name in a notice.
NOTICE_PREFIXES = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
]

# Notices with no license name, or with a one-word name where a long prefix would dominate the match.
OTHER_NOTICES = {
    "Unlicense": [
        f"{prefix} the Unlicense"
        for prefix in NOTICE_PREFIXES
        if len(prefix.split()) == 2
    ],
    "LicenseRef-AllRightsReserved": ["All rights reserved"],
    "LicenseRef-PublicDomain": [
        "This work is in the public domain",
        "Released into the public domain",
    ],
}

# Generic trailing words that do not distinguish one license name from another.
NAME_SUFFIXES = frozenset({"license", "international", "universal"})


def notice_templates() -> dict[str, list[str]]:
    """Return the notice templates, keyed by license identifier."""
    names = dict(LICENSE_NAMES)
    for variant in CC_VARIANTS:
        long_name = "-".join(
            CC_CONDITIONS[condition] for condition in variant.split("-")
        )
        names[f"CC-{variant}-4.0"] = [
            f"CC {variant} 4.0",
            f"a Creative Commons {long_name} 4.0 International License",
        ]
    templates = {
        spdx_id: [f"{prefix} {name}" for name in aliases for prefix in NOTICE_PREFIXES]
        for spdx_id, aliases in names.items()
    }
    return templates | OTHER_NOTICES
