"""Text templates for licence detection."""

import re
from dataclasses import dataclass

# After lower-casing A-Z, a word is a run of a-z, digits and non-ASCII characters. The JVM tests the ranges in order,
# so most characters match on the first; a negated class would test every character against all of them.
WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"


@dataclass(frozen=True)
class LicenceTemplate:
    """A licence ``label`` and one ``wording`` of that licence, with each required key phrase in [brackets]."""

    label: str
    wording: str

    def words(self) -> list[tuple[str, int | None]]:
        """Tokenise the wording into (word, key phrase index) pairs. The index is None outside key phrases."""
        segments = re.split(r"[\[\]]", self.wording.encode().lower().decode())
        return [
            (word, i // 2 if i % 2 else None)
            for i, segment in enumerate(segments)
            for word in re.findall(WORD_PATTERN, segment)
        ]


# Templates that match the most common licences by name alone.
NAME_TEMPLATES = (
    LicenceTemplate("gpl", "[GNU General Public License]"),
    LicenceTemplate("apache", "[Apache License]"),
    LicenceTemplate("cc-by", "[CC BY]"),
    LicenceTemplate("mit", "[MIT License]"),
)

# The opening words of standard licence notices, and common short-form statements.
NOTICE_TEMPLATES = (
    LicenceTemplate(
        "agpl", "under the terms of the [GNU Affero General Public License]"
    ),
    LicenceTemplate("all-rights-reserved", "[All rights reserved]"),
    LicenceTemplate("apache", "[SPDX-License-Identifier: Apache]-2.0"),
    LicenceTemplate("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    LicenceTemplate(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
    ),
    LicenceTemplate(
        "cc-by",
        "licensed under a [Creative Commons Attribution] 4.0 International License",
    ),
    LicenceTemplate("cc-by-nc", "[CC BY-NC] 4.0"),
    LicenceTemplate("cc-by-nd", "[CC BY-ND] 4.0"),
    LicenceTemplate("cc-by-sa", "[CC BY-SA] 4.0"),
    LicenceTemplate("cc0", "[CC0 1.0] Universal"),
    LicenceTemplate("gpl", "[SPDX-License-Identifier: GPL]"),
    LicenceTemplate("gpl-2.0", "under the [GNU General Public License, version 2]"),
    LicenceTemplate("gpl-3.0", "under the [GNU General Public License, version 3]"),
    LicenceTemplate(
        "gpl-3.0",
        "under the terms of the [GNU General Public License] as published by the Free Software Foundation, "
        "[either version 3] of the License",
    ),
    LicenceTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee is hereby granted]",
    ),
    LicenceTemplate(
        "lgpl", "under the terms of the [GNU Lesser General Public License]"
    ),
    LicenceTemplate("mit", "[SPDX-License-Identifier: MIT]"),
    LicenceTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to [deal in the Software without restriction]',
    ),
    LicenceTemplate(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    LicenceTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)
