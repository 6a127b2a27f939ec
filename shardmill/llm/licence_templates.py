"""Licence names and standard notices used as templates for licence detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text that identifies the licence ``label``.

    A notice allows minor rewording, but must contain all of its ``key_phrases``. A template with no
    key phrases is a licence name and must match in full, word for word.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Names of the four most common licence families.
FAMILY_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

# Names of specific licences and versions, and their SPDX tags.
NAMES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("gpl-2.0", "General Public License, version 2"),
    Template("gpl-3.0", "General Public License, version 3"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("mpl", "Mozilla Public License"),
    Template("epl", "Eclipse Public License"),
    Template("bsd", "BSD License"),
    Template("bsd-2-clause", "BSD 2-Clause"),
    Template("bsd-3-clause", "BSD 3-Clause"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Attribution-ShareAlike"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Attribution-NoDerivatives"),
    Template("cc0", "CC0 1.0"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    Template("gpl", "SPDX-License-Identifier: GPL"),
    Template("mit", "SPDX-License-Identifier: MIT"),
)

# Opening sentences of each licence's standard notice.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        ' associated documentation files (the "Software"), to deal in the Software without restriction',
        ("permission is hereby granted", "free of charge", "without restriction"),
    ),
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License",
        ("apache license", "except in compliance"),
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " General Public License as published by the Free Software Foundation",
        ("redistribute it", "gnu general public"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
        " provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
        " is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)

TEMPLATES = (*FAMILY_NAMES, *NAMES, *NOTICES)
