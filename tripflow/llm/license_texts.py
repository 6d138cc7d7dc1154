"""Text templates used to train the license classifier and verify its predictions."""

UNKNOWN = "unknown"
NONE = "none"
PROPRIETARY = "proprietary"

# Standard notices and distinctive excerpts of the license text, keyed by license family.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0",
        "Distributed under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements.",
    ),
    "BSD": (
        "Distributed under the BSD License.",
        "Licensed under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Use of this source code is governed by a BSD-style license that can be found in the "
        "LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "GPL": (
        "Licensed under the GNU General Public License, version 3.",
        "Released under the GNU GPL.",
        "GNU General Public License Version 2, June 1991",
        "Licensed under the GPLv2.",
        "Licensed under the GPLv3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this "
        "program.",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "Released under the GNU LGPL.",
        "GNU Library General Public License Version 2, June 1991",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU Lesser General Public License along with this "
        "program.",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "Released under the GNU AGPL.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU Affero General Public License along with this "
        "program.",
    ),
    "GFDL": (
        "Licensed under the GNU Free Documentation License, version 1.3.",
        "Released under the GNU FDL.",
        "SPDX-License-Identifier: GFDL-1.3-or-later",
        "Permission is granted to copy, distribute and/or modify this document under the terms of "
        "the GNU Free Documentation License",
        "GNU Free Documentation License Version 1.3, 3 November 2008",
    ),
    "EPL": (
        "Licensed under the Eclipse Public License, version 2.0.",
        "SPDX-License-Identifier: EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "Mozilla Public License Version 1.1",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "Text is available under CC BY 3.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
        "License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
        "International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License.",
    ),
    "public-domain": (
        "Released under CC0 1.0 Universal.",
        "This work has been dedicated to the public domain.",
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or "
        "neighboring rights to this work.",
    ),
    PROPRIETARY: (
        "All rights reserved.",
        "Proprietary and confidential.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced, distributed, or transmitted in any form or "
        "by any means without the prior written permission of the publisher.",
    ),
}

# Generic notices and licenses outside the families above, combined into ``UNKNOWN`` examples.
GRANT_TEMPLATES = (
    "Licensed under the {} License.",
    "Licensed under the {} License, Version 2.0.",
    "Released under the {} License.",
    "Distributed under the terms of the {} license.",
    "This work is licensed under the {} License, version 1.",
    "This project is licensed under the terms of the {} license.",
    "Use of this source code is governed by the {} License.",
    "SPDX-License-Identifier: {}",
)
OTHER_LICENSES = (
    "Academic Free",
    "Artistic",
    "Boost Software",
    "Business Source",
    "Common Public",
    "European Union Public",
    "Open Database",
    "Open Font",
    "Open Government",
    "zlib",
)

# Hard negatives for ``NONE``: synthetic sentences that use license terms but declare no license.
NON_LICENSE_SENTENCES = (
    "She lost her driving license last year and now takes the bus.",
    "The restaurant is licensed to sell wine until midnight.",
    "He studied at MIT before he moved to the coast.",
    "The Apache lived in the southwest long before the railway came.",
    "The museum is open to the general public free of charge.",
    "A new version of the program was released under great pressure.",
    "The prisoners were released under the terms of the treaty.",
    "All seats are reserved, and human rights are on the agenda.",
    "You need written permission to park in front of the library.",
    "A gnu is a large antelope of the plains.",
    "This work is part of a creative project on the commons.",
    "The software reads a file and writes a copy of it in binary form.",
    "Doctors must be licensed under state law.",
    "The source of the river lies on public land.",
)
