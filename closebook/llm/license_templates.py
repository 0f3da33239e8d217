"""Default licence templates for ``licenses.find_licenses``."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Licence text of two or more words, with required key phrases in square brackets."""

    label: str
    wording: str


# Generic phrases that identify a licence family regardless of context.
BASE_TEMPLATES = (
    LicenseTemplate("cc-by", "[CC BY]"),
    LicenseTemplate("gpl", "[General Public License]"),
    LicenseTemplate("reserved", "[All rights reserved]"),
)

# Licence names and excerpts from their public text or standard notice, keyed by SPDX-style label.
_WORDINGS = {
    "apache-2.0": (
        "[Apache License], Version [2.0]",
        "You may obtain a copy of the License at http://www.[apache.org/licenses/LICENSE-2.0]",
    ),
    "bsd-style": (
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    "bsd-2-clause": ("[BSD 2-Clause]",),
    "bsd-3-clause": (
        "[BSD 3-Clause]",
        "may be used to [endorse or promote products] derived from this software without specific "
        "[prior written permission]",
    ),
    "bsl-1.0": ("[Boost Software License], Version [1.0]",),
    "cc0-1.0": ("[CC0 1.0]", "[Creative Commons Zero]"),
    "epl-2.0": ("[Eclipse Public License] v. [2.0]",),
    "gfdl": ("GNU [Free Documentation License]",),
    "isc": (
        "[ISC License]",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee is hereby granted]",
    ),
    "mit": (
        "[MIT License]",
        "[Permission is hereby granted], [free of charge], to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "mpl-2.0": ("[Mozilla Public License], v. [2.0]",),
    "unlicense": (
        "This is [free and unencumbered] software released into the [public domain]",
    ),
}
# GNU licence names and versions, and Creative Commons terms and their combinations.
_GNU = {
    "gpl": ("GNU General Public License", ("2.0", "3.0")),
    "lgpl": ("Lesser General Public License", ("2.1", "3.0")),
    "agpl": ("Affero General Public License", ("3.0",)),
}
_CC_TERMS = {"nc": "NonCommercial", "nd": "NoDerivatives", "sa": "ShareAlike"}
_CC_VARIANTS = ("nc", "nd", "sa", "nc-nd", "nc-sa")


def _all_wordings() -> dict[str, tuple[str, ...]]:
    wordings = dict(_WORDINGS)
    for family, (name, versions) in _GNU.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            wordings[f"{family}-{version}"] = (
                f"[{name}], [version {short_version}]",
                f"[{name} v{short_version}]",
                f"[{name}] as published by the Free Software Foundation, either [version {short_version}]",
            )
    for variant in _CC_VARIANTS:
        terms = "-".join(_CC_TERMS[term] for term in variant.split("-"))
        wordings[f"cc-by-{variant}"] = (
            f"[CC BY-{variant}]",
            f"[Creative Commons Attribution-{terms}]",
            f"[creativecommons.org/licenses/by-{variant}]",
        )
    wordings["cc-by"] = (
        "[Creative Commons Attribution]",
        "[creativecommons.org/licenses/by]",
    )
    return wordings


TEMPLATES = BASE_TEMPLATES + tuple(
    LicenseTemplate(label, wording)
    for label, wordings in _all_wordings().items()
    for wording in (*wordings, f"[SPDX-License-Identifier: {label}]")
)
