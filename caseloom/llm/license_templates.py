"""Text templates for detecting public licenses."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from caseloom.llm.words import TERM_TRANSLATION_TABLE


@dataclass(frozen=True)
class LicenseTemplate:
    """License text and its ``label``. ``tolerance`` is the fraction of words that may differ."""

    label: str
    text: str
    tolerance: float = 0.0

    def __post_init__(self) -> None:
        if not self.words or not 0 <= self.tolerance < 1:
            raise ValueError(
                f"a template of {self.label} needs words and a tolerance below 1"
            )

    @cached_property
    def words(self) -> list[bytes]:
        """The template's normalized tokens. Matching compares only these."""
        return self.text.encode().translate(TERM_TRANSLATION_TABLE).split()

    @property
    def max_edits(self) -> int:
        """The maximum number of word insertions, deletions and substitutions in a match."""
        return int(self.tolerance * len(self.words))


NOTICE_TOLERANCE = 0.2

# The names of the three most common license families.
FAMILY_NAMES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

# License names and short statements that must match word for word.
_STATEMENTS = {
    "agpl": "Affero General Public License",
    "all-rights-reserved": "All rights reserved",
    "apache-2.0": "Apache License, Version 2.0",
    "cc-by-4.0": "CC BY 4.0",
    "cc-by-nc": "CC BY-NC",
    "cc-by-nd": "CC BY-ND",
    "cc-by-sa": "CC BY-SA",
    "cc0-1.0": "CC0 1.0",
    "gpl-2.0": "GNU General Public License, version 2",
    "gpl-3.0": "GNU General Public License, version 3",
    "lgpl": "Lesser General Public License",
    "mpl": "Mozilla Public License",
}

# The opening text of each license's standard notice.
_NOTICES = {
    "apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at"
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer."
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation"
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at"
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software"
    ),
}

TEMPLATES = (
    *FAMILY_NAMES,
    *(LicenseTemplate(label, text) for label, text in _STATEMENTS.items()),
    *(
        LicenseTemplate(label, text, NOTICE_TOLERANCE)
        for label, text in _NOTICES.items()
    ),
)
