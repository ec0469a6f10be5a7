SELECT code AS provinceCode, province FROM provinces
