"""Licence name and notice templates for the licence scanner."""

import re
from dataclasses import dataclass

# Matches a word in lowercased text. Java runs this several times faster than the equivalent negated character class.
WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"


@dataclass(frozen=True)
class Template:
    """A text pattern that identifies the licence `label`.

    Phrases in braces are required, and the rest may match partially. A template without braces is a licence name,
    which must match word for word.
    """

    label: str
    text: str

    @property
    def is_name(self) -> bool:
        return "{" not in self.text

    @property
    def words(self) -> list[str]:
        return _words(self.text)

    @property
    def key_phrases(self) -> list[tuple[int, list[str]]]:
        """The word offset and the words of each required phrase."""
        matches = re.finditer(r"\{(.*?)\}", self.text)
        return [
            (len(_words(self.text[: match.start()])), _words(match[1]))
            for match in matches
        ] or [(0, self.words)]


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


# Licence names for which the scanner counts every occurrence.
BASE_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Additional licence names, SPDX tags and the opening text of standard licence notices.
NOTICES = (
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("mpl", "Mozilla Public License"),
    Template("epl", "Eclipse Public License"),
    Template("boost", "Boost Software License"),
    Template("bsd", "BSD License"),
    Template("isc", "ISC License"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("rights-reserved", "All rights reserved"),
    Template("apache", "SPDX-License-Identifier: Apache"),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template("gpl", "SPDX-License-Identifier: GPL"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software {without restriction}, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense",
    ),
    Template(
        "apache",
        "you may not use this file except {in compliance with the License}. You may obtain a copy of the License at "
        "http://www.{apache.org/licenses}/LICENSE-2.0",
    ),
    Template(
        "gpl",
        "This program is free software: you can {redistribute it and/or modify} it under the terms of {the GNU GPL} "
        "as published by the Free Software Foundation",
    ),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} provided "
        "that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose {with or without fee} "
        "{is hereby granted}, provided that the above copyright notice and this permission notice appear",
    ),
    Template(
        "zlib",
        "{Permission is granted to anyone} to use this software for any purpose, including commercial applications, "
        "and to alter it and {redistribute it freely}",
    ),
    Template(
        "unlicense",
        "This is {free and unencumbered} software released into the {public domain}",
    ),
)
