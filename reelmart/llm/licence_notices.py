"""Notice templates used to identify licence families."""

from typing import NamedTuple

UNKNOWN = "unknown"


class LicenceFamily(NamedTuple):
    """A family's names (as in "licensed under ..."), SPDX identifiers and standard notice text."""

    names: tuple[str, ...] = ()
    identifiers: tuple[str, ...] = ()
    sentences: tuple[str, ...] = ()


def _build_gnu_family(variant: str, acronym: str, *versions: str) -> LicenceFamily:
    title = " ".join(filter(None, ["the GNU", variant, "General Public License"]))
    return LicenceFamily(
        (
            title,
            f"the {acronym}",
            f"the GNU {acronym}",
            *(f"{acronym}v{version}" for version in versions),
        ),
        tuple(f"{acronym}-{version}" for version in versions),
        (
            f"you can redistribute it and/or modify it under the terms of {title} as published by"
            " the Free Software Foundation",
            f"You should have received a copy of {title} along with this program",
        ),
    )


def _build_creative_commons_family(*variants: tuple[str, str]) -> LicenceFamily:
    return LicenceFamily(
        tuple(
            name
            for code, title in variants
            for name in (
                f"CC {code} 4.0",
                f"CC {code} 3.0",
                f"a Creative Commons {title} License",
            )
        ),
        tuple(f"CC-{code}-4.0" for code, _ in variants),
        tuple(
            sentence
            for code, title in variants
            for sentence in (
                f"This work is licensed under a Creative Commons {title} 4.0 International License",
                f"creativecommons.org/licenses/{code}/4.0",
            )
        ),
    )


# The public names and notices of each family.
FAMILIES = {
    "mit": LicenceFamily(
        ("the MIT License", "the Expat License"),
        ("MIT",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            " software and associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies"
            " or substantial portions of the Software",
        ),
    ),
    "apache": LicenceFamily(
        ("the Apache License", "the Apache License, Version 2.0", "Apache 2.0"),
        ("Apache-2.0",),
        (
            "Licensed to the Apache Software Foundation under one or more contributor license"
            " agreements",
            "www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "bsd": LicenceFamily(
        ("the BSD License", "the BSD 2-Clause License", "the BSD 3-Clause License"),
        ("BSD-2-Clause", "BSD-3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are"
            " permitted provided that the following conditions are met",
            "Use of this source code is governed by a BSD-style license",
        ),
    ),
    "mpl": LicenceFamily(
        ("the Mozilla Public License", "the MPL 2.0"),
        ("MPL-2.0",),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ),
    ),
    "gpl": _build_gnu_family("", "GPL", "2", "3"),
    "lgpl": _build_gnu_family("Lesser", "LGPL", "2.1", "3"),
    "agpl": _build_gnu_family("Affero", "AGPL", "3"),
    "cc-by": _build_creative_commons_family(("BY", "Attribution")),
    "cc-by-sa": _build_creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "cc-by-nd": _build_creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "cc-by-nc": _build_creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "public-domain": LicenceFamily(
        ("CC0", "CC0 1.0 Universal", "the Unlicense"),
        ("CC0-1.0", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain",
            "This work has been dedicated to the public domain",
        ),
    ),
    "proprietary": LicenceFamily(
        sentences=(
            "All rights reserved",
            "Copyright. All rights reserved",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
            "No part of this publication may be reproduced without prior written permission",
        ),
    ),
    # Hard negatives: phrases that resemble a notice but name no known family.
    UNKNOWN: LicenceFamily(
        (
            "the Example License",
            "the Example License, Version 2.0",
            "the Example Public License, version 3",
            "a commercial license",
            "the terms of this agreement",
        ),
        ("Example-1.0",),
        (
            "This work is licensed",
            "Copyright by the authors",
            "See the license file for a copy of the terms and conditions",
            "The general public has a right to free software",
            "All human rights are universal",
            "All seats are reserved",
        ),
    ),
}

_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
)


def templates(family: LicenceFamily) -> list[str]:
    """Return all notice templates for a licence family."""
    return [
        *(f"{prefix} {name}" for prefix in _NOTICE_PREFIXES for name in family.names),
        *(f"under the terms of {name}" for name in family.names),
        *(
            f"SPDX-License-Identifier: {identifier}"
            for identifier in family.identifiers
        ),
        *family.sentences,
    ]
