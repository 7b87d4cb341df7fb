"""Labelled training paragraphs for the licence classifier.

Each licence family has examples of its standard notices and the opening lines of its licence
text. The examples are also used as templates to confirm a prediction.
"""

UNKNOWN = "unknown"

# Common notice phrasings, formatted with a licence name.
_PHRASE_TEMPLATES = (
    "Licensed under {}.",
    "This work is licensed under {}.",
    "Released under {}.",
    "This project is distributed under the terms of {}.",
    "The text is available under {}.",
)
_LICENSE_NAMES = {
    "MIT": ("the MIT License", "the MIT licence"),
    "Apache": ("the Apache License, Version 2.0", "the Apache 2.0 license"),
    "GPL": ("the GNU General Public License", "the GNU GPL v2", "the GPLv3"),
    "LGPL": ("the GNU Lesser General Public License", "the GNU LGPL"),
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL"),
    "BSD": ("the BSD 3-Clause License", "the simplified BSD licence"),
    "MPL": ("the Mozilla Public License 2.0", "the MPL"),
    "ISC": ("the ISC License",),
    "CC-BY": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "the CC-BY-SA licence",
        "the Creative Commons Attribution-ShareAlike License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives License",
    ),
    "public-domain": ("CC0 1.0 Universal", "the Unlicense"),
}
_LICENSE_PASSAGES = {
    "MIT": (
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    "Apache": (
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.",
    ),
    "GPL": (
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
    ),
    "LGPL": (
        "SPDX-License-Identifier: LGPL-2.1-only",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version.",
    ),
    "AGPL": (
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version.",
    ),
    "BSD": (
        "SPDX-License-Identifier: BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ),
    "MPL": (
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "ISC": (
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
        "The author has placed this text in the public domain.",
        "Dedicated to the public domain by its creator.",
        "I hereby release it into the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright the authors. All rights reserved.",
        "(c) The Publishing Company, Inc., all rights reserved.",
        "All rights reserved worldwide.",
        "Images remain the property of their owners, with all rights reserved.",
        "All rights reserved. No part of this publication may be reproduced without permission.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
    ),
    # Hard negatives: ordinary sentences that share vocabulary with licence notices.
    UNKNOWN: (
        "She studied physics at MIT and later taught there.",
        "Er kommt mit dem Zug und bringt ein Buch mit.",
        "The Apache web server version 2.4 was released last week.",
        "The Apache people live in the south west.",
        "You need a driving license to rent a car, and the licence must be valid.",
        "The restaurant is licensed to sell wine under local law.",
        "He was released under the terms of the agreement.",
        "The museum is open to the general public free of charge.",
        "A gnu is a large antelope, and the lesser kudu is a smaller one.",
        "The GNU compiler is available on BSD systems.",
        "Please cc me by Friday about version 4.0 of the project.",
        "The House of Commons debated creative industries and public rights.",
        "All seats are reserved, and all members have equal rights.",
        "The program copies the source file to a binary form without modification.",
        "Permission to build was granted, subject to the following conditions.",
        "The domain name is published by the foundation and open to the public.",
        "This work is distributed across the team, and the text is available on request.",
        "We discussed which software license would suit the library.",
        "The attribution of the painting to international artists is disputed.",
        "The score was 2 to 0 after 3 minutes, and 4 to 1 at the end.",
        "Copyright law differs between countries, as the authors explain.",
        "The flight from Charlotte, NC lands in Adelaide, SA.",
    ),
}

EXAMPLES = (
    *(
        (family, template.format(name))
        for family, names in _LICENSE_NAMES.items()
        for name in names
        for template in _PHRASE_TEMPLATES
    ),
    *(
        (family, passage)
        for family, passages in _LICENSE_PASSAGES.items()
        for passage in passages
    ),
)
