"""Notice templates for common licenses: names in typical phrases, standard headers and full license texts."""

from importlib.resources import files

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# License names keyed by SPDX identifier. The identifier itself is also used as a name.
_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "CC0-1.0": ["Creative Commons CC0 1.0 Universal"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"
    ],
    "CC-BY-NC-ND-4.0": [
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"
    ],
    "Unlicense": [],
}
_PHRASES = (
    "Licensed under {}",
    "Released under the {}",
    "License: {}",
    "Distributed under the terms of the {}",
    "This work is licensed under the {}",
    "This project is licensed under the {}",
    "This software is released under the {}",
    "This library is distributed under the {}",
    "This package is available under the {}",
    "This file is provided under the {}",
    "This program is made available under the {}",
    "Code in this repository is under the {}",
    "This source code is governed by the {}",
)

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution."
)
_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any "
    "later version."
)
# Standard license headers and grant clauses.
_GRANTS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License. You may obtain a copy of the License at",
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": f"{_BSD} Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written permission.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
    "MPL was not distributed with this file, You can obtain one at",
    "GPL-2.0": _GNU.format("General", "2"),
    "GPL-3.0": _GNU.format("General", "3"),
    "LGPL-2.1": _GNU.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU.format("Lesser General", "3"),
    "AGPL-3.0": _GNU.format("Affero General", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}

_HEADERS = {
    "Apache-2.0": "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. "
    "See the NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF "
    'licenses this file to You under the Apache License, Version 2.0 (the "License"); you may not use this file except '
    "in compliance with the License. You may obtain a copy of the License at",
}
_AGPL_SERVER_CLAUSE = (
    "The GNU Affero General Public License is designed specifically to ensure that, in such cases, the modified source "
    "code becomes available to the community. It requires the operator of a network server to provide the source code "
    "of the modified version running there to the users of that server. Therefore, public use of a modified version, "
    "on a publicly accessible server, gives the public access to the source code of the modified version."
)
_AGPL_NETWORK_CLAUSE = (
    "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of "
    "this License, if you modify the Program, your modified version must prominently offer all users interacting with "
    "it remotely through a computer network (if your version supports such interaction) an opportunity to receive the "
    "Corresponding Source of your version by providing access to the Corresponding Source from a network server at no "
    "charge, through some standard or customary means of facilitating copying of software."
)


def _load_license_texts() -> dict[str, str]:
    """Load the files in ``license_texts`` with whitespace collapsed, keyed by SPDX identifier (the file stem)."""
    paths = sorted(
        (files("holdfast.llm") / "license_texts").iterdir(), key=lambda path: path.name
    )
    texts = {
        path.name.removesuffix(".txt"): " ".join(path.read_text("utf-8").split())
        for path in paths
    }
    # The AGPL differs from the GPL only in its preamble and section 13. Without its own template it would match as GPL.
    affero = texts["GPL-3.0"].replace(
        "13. Use with the GNU Affero General Public License.", _AGPL_NETWORK_CLAUSE
    )
    affero = affero.replace("GNU General", "GNU Affero General")
    preamble = affero[: affero.index("To protect your rights")]
    return texts | {
        "AGPL-3.0": f"{preamble}{_AGPL_SERVER_CLAUSE} {affero[affero.index('The precise terms') :]}"
    }


# (license identifier, template text) pairs.
TEMPLATES = (
    *_GRANTS.items(),
    *_HEADERS.items(),
    *_load_license_texts().items(),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in _NAMES),
    *((spdx, name) for spdx, names in _NAMES.items() for name in names),
    *(
        (spdx, phrase.format(name))
        for spdx, names in _NAMES.items()
        for name in (spdx, *names)
        for phrase in _PHRASES
    ),
)
