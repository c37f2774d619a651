"""Default templates for license detection."""

import re
import string
from dataclasses import dataclass

# Word separator, applied after ASCII lowercasing: any ASCII characters other than a-z and 0-9.
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class LicenseTemplate:
    """The ``text`` of a license notice and the ``key_phrases`` required for a fuzzy match.

    A template without key phrases is treated as a single phrase and must match word for word.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()

    @property
    def words(self) -> list[str]:
        """The normalized words of the template text."""
        return split_words(self.text)


def split_words(text: str) -> list[str]:
    """Lowercase ASCII letters and split into words, using the same rules as for documents."""
    lowercased = text.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return [word for word in re.split(SEPARATOR_PATTERN, lowercased) if word]


# Phrases that explicitly name a license.
PHRASE_TEMPLATES = (
    LicenseTemplate("mit", "under the MIT license"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# Standard notices and opening sentences of common public licenses.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
        ("Apache", "2.0"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered", "public domain"),
    ),
    LicenseTemplate(
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
        ("Creative Commons Attribution 4.0",),
    ),
    LicenseTemplate(
        "cc-by-sa",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        ("Attribution-ShareAlike",),
    ),
    LicenseTemplate(
        "cc-by-nc",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        ("Attribution-NonCommercial",),
    ),
    LicenseTemplate(
        "all-rights-reserved", "All rights reserved.", ("all rights reserved",)
    ),
    *(
        LicenseTemplate(f"{label}-{version}", text, (name, f"version {version}"))
        for label, name, versions in (
            ("gpl", "GNU General Public License", ("2", "3")),
            ("lgpl", "GNU Lesser General Public License", ("2.1", "3")),
            ("agpl", "GNU Affero General Public License", ("3",)),
        )
        for version in versions
        for text in (
            f"licensed under the {name}, version {version}",
            f"under the terms of the {name} as published by the Free Software Foundation, either"
            f" version {version} of the License",
        )
    ),
)

TEMPLATES = PHRASE_TEMPLATES + NOTICE_TEMPLATES
