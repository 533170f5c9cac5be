"""Templates for the licence scanner: the names and standard notices of widely used licences."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A ``text`` that identifies the licence ``label``, with the ``confidence`` assigned to a full match.

    Without ``key_phrases`` the text must match word for word. With them, fuzzy matches are allowed as long as every
    key phrase is present.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    confidence: float = 1.0


# Generic phrases that suggest a licence family without naming a specific licence.
BASE_PHRASES = (
    LicenseTemplate("cc-by", "CC BY", confidence=0.5),
    LicenseTemplate("gpl", "General Public License", confidence=0.5),
    LicenseTemplate("reserved", "All rights reserved", confidence=0.5),
)

# Common licence names.
LICENSE_NAMES = (
    LicenseTemplate("agpl", "Affero General Public License", confidence=0.8),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0", confidence=0.8),
    LicenseTemplate("apache-2.0", "Apache License 2.0", confidence=0.8),
    LicenseTemplate("bsd-2-clause", "BSD 2-Clause", confidence=0.8),
    LicenseTemplate("bsd-3-clause", "BSD 3-Clause", confidence=0.8),
    LicenseTemplate("cc-by", "Creative Commons Attribution", confidence=0.8),
    LicenseTemplate("cc-by-nc", "CC BY-NC", confidence=0.8),
    LicenseTemplate(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", confidence=0.8
    ),
    LicenseTemplate("cc-by-nd", "CC BY-ND", confidence=0.8),
    LicenseTemplate("cc-by-sa", "CC BY-SA", confidence=0.8),
    LicenseTemplate(
        "cc-by-sa", "Creative Commons Attribution-ShareAlike", confidence=0.8
    ),
    LicenseTemplate("cc0-1.0", "CC0 1.0", confidence=0.8),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2", confidence=0.8),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3", confidence=0.8),
    LicenseTemplate("lgpl", "Lesser General Public License", confidence=0.8),
    LicenseTemplate("mit", "MIT License", confidence=0.8),
    LicenseTemplate("mpl", "Mozilla Public License", confidence=0.8),
)

# Opening sentences of the standard licence headers.
LICENSE_NOTICES = (
    LicenseTemplate(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        ("Apache License", "in compliance with the License"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    *(
        LicenseTemplate(
            f"gpl-{version}.0",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"General Public License as published by the Free Software Foundation, either version {version} of the "
            "License, or (at your option) any later version",
            ("GNU General Public License", f"version {version}"),
        )
        for version in (2, 3)
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("is hereby granted", "free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
        ("free and unencumbered", "public domain"),
    ),
)
