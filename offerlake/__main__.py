from offerlake.cli import main

raise SystemExit(main())
