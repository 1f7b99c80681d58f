"""Reference texts used to train the licence classifier and confirm its predictions."""

# Common names and identifiers for each licence family.
LICENCE_NAMES = {
    "MIT": [
        "MIT License",
        "MIT Licence",
        "Expat License",
        "SPDX-License-Identifier: MIT",
    ],
    "Apache": [
        "Apache License",
        "Apache License, Version 2.0",
        "Apache Licence",
        "Apache Software License",
        "Apache-2.0",
    ],
    "BSD": [
        "BSD License",
        "BSD Licence",
        "BSD-style license",
        "BSD-2-Clause",
        "BSD-3-Clause",
    ],
    "MPL": ["Mozilla Public License", "Mozilla Public Licence", "MPL-2.0", "MPL 1.1"],
    "GPL": [
        "GNU General Public License",
        "GNU General Public Licence",
        "GNU General Public License, version 2",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ],
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"],
    "CC-BY": [
        "CC BY",
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution License",
    ],
    "CC-BY-SA": ["CC BY-SA", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike"],
    "CC-BY-ND": [
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
    ],
    "public-domain": [
        "CC0",
        "CC0 1.0 Universal",
        "Unlicense",
        "Public Domain Dedication",
    ],
    "proprietary": [],
}

# Sentences from each family's standard notices.
NOTICES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
    ],
    "proprietary": [
        "All rights reserved",
        "Copyright (c) the publisher. All rights reserved",
        "Proprietary and confidential",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without prior written permission",
    ],
}

# Licence statement templates; %s is the placeholder for the licence name.
STATEMENT_TEMPLATES = [
    "%s",
    "License: %s",
    "Licensed under %s",
    "Distributed under the %s",
    "Released under the terms of the %s",
    "This work is licensed under a %s license",
    "The text is available under the %s; additional terms may apply",
    "Copyright (c) the authors. All rights reserved. Published under the %s",
    "Use of this source code is governed by the %s that can be found in the LICENSE file",
    "You may share and adapt this material as the %s, version 3 or later, allows",
]

# Licences outside the supported families.
OTHER_NAMES = [
    "Artistic License",
    "Boost Software License",
    "Eclipse Public License 2.0",
    "Open Font Licence",
    "same terms as before",
]

# Hard negatives: ordinary sentences that contain licence vocabulary.
NEGATIVE_SENTENCES = [
    "She studied at MIT and has a license to teach",
    "The Apache lived in the south west",
    "Version 2.0 of the software was released to the general public",
    "You may not drive without a licence",
    "All seats are reserved, and the rights of passengers are published in this file",
    "The gnu is free to roam in the public park",
    "A creative use of the commons was permitted by the House",
    "Send a copy by mail and cc the authors",
    "The domain of this function is not public",
]
